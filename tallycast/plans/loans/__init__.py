"""Credit risk: estimate each loan's expected loss and the commission needed to cover it."""
