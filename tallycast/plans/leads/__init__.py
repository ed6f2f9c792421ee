"""Lead scoring: predict conversion, segment the leads and prioritize them for sales calls."""
