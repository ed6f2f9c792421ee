"""URL filtering by explicit rules, falling back to empirical-Bayes host reputation when no rule matches.

A host's bad page count is modelled as binomial, with a rate drawn from a beta distribution centred on the rate of
its registered domain. Domains vary around their public suffix in the same way, and suffixes around the whole crawl.
The variance at each level is estimated from the labelled outcomes. A host with few labelled pages is therefore
shrunk towards its parent's rate, and is blocked only if the posterior lower bound of its rate exceeds the threshold.
"""

from collections.abc import Collection, Mapping
from statistics import NormalDist
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallycast.llm.joins import skew_aware_join
from tallycast.llm.texts import quoted_col
from tallycast.operators.relational import aggregate_by
from tallycast.sources.storage import materialize

ALLOW, BLOCK = "allow", "block"

# Common multi-label public suffixes. The last label of a host is always treated as a suffix.
COMPOUND_SUFFIXES = (
    "ac.jp",
    "ac.uk",
    "co.in",
    "co.jp",
    "co.kr",
    "co.nz",
    "co.uk",
    "co.za",
    "com.ar",
    "com.au",
    "com.br",
    "com.cn",
    "com.mx",
    "com.tr",
    "com.tw",
    "edu.au",
    "gov.uk",
    "ne.jp",
    "net.au",
    "or.jp",
    "org.au",
    "org.uk",
)

_HIERARCHY_LEVELS = ("site", "domain", "suffix", "crawl")
# The crawl-level prior is one pseudo-observation with a bad rate of 10%.
_CRAWL_STRENGTH, _CRAWL_RATE = 1.0, 0.1
_WEAKEST_PRIOR = 2.0
_UNKNOWN_PRIOR = 10.0
_STRONGEST_PRIOR = 1000.0


def classify_urls(
    pages: DataFrame,
    is_bad: Column,
    rules: Mapping[str, str] | None = None,
    id_col: str = "page_id",
    url_col: str = "url",
    max_bad_rate: float = 0.3,
    confidence: float = 0.95,
    suffixes: Collection[str] = COMPOUND_SUFFIXES,
) -> DataFrame:
    """Return each row's id, ``host``, ``path``, ``rule``, ``verdict``, ``bad_rate`` and ``bad_rate_bound``.

    ``is_bad`` is the page's label, or null for a URL that only needs a verdict. ``rules`` maps entries such as
    ``example.net/en/`` to ``allow`` or ``block``. A rule matches its host and all subdomains when its path is a
    prefix of the URL's path. The longest matching rule wins, with ties broken by the longer host. If no rule matches,
    a page is blocked when its host's rate exceeds ``max_bad_rate`` with the given posterior ``confidence``.

    URLs that are null or lack ``://`` get an empty host and path, and all share one reputation. Duplicate rows are
    each classified and each counted as evidence. Other columns are ignored regardless of their names, and empty
    input returns no rows.
    """
    urls_df = pages.select(
        quoted_col(id_col).alias("id"),
        *extract_url_parts(quoted_col(url_col)),
        is_bad.cast("boolean").alias("is_bad"),
    )
    urls_df = urls_df.withColumn(
        "site", F.regexp_replace("host", r"(?s)^.*@|\.?(:\d*)?\z", "")
    )
    reputation_df = materialize(compute_host_reputation(urls_df, confidence, suffixes))
    scored_df = skew_aware_join(
        urls_df.drop("is_bad"), reputation_df, ["site"], "pages"
    )
    reputation_verdict = F.when(
        F.col("bad_rate_bound") > max_bad_rate, BLOCK
    ).otherwise(ALLOW)
    return scored_df.withColumn("fit", _match_url_rule(rules or {})).select(
        F.col("id").alias(id_col),
        "host",
        "path",
        "fit.rule",
        F.coalesce("fit.verdict", reputation_verdict).alias("verdict"),
        "bad_rate",
        "bad_rate_bound",
    )


def extract_url_parts(url: Column) -> tuple[Column, Column]:
    """Extract the ``host`` after the first ``://``, with A-Z lowercased, and the ``path`` without query or fragment."""
    host, path = (
        F.regexp_extract(F.coalesce(url, F.lit("")), "://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    return F.translate(host, ascii_uppercase, ascii_lowercase).alias(
        "host"
    ), path.alias("path")


def _match_url_rule(rules: Mapping[str, str]) -> Column:
    rule_matches = []
    for rule in sorted(
        rules, key=lambda rule: (len(rule), len(rule.partition("/")[0])), reverse=True
    ):
        if rules[rule] not in (ALLOW, BLOCK):
            raise ValueError(f"rule {rule} must say {ALLOW} or {BLOCK}")
        host, slash, path = rule.partition("/")
        host_matches = F.concat(F.lit("."), "host").endswith(f".{host.lower()}")
        result = F.struct(
            F.lit(rule).alias("rule"), F.lit(rules[rule]).alias("verdict")
        )
        rule_matches.append(
            F.when(host_matches & F.col("path").startswith(slash + path), result)
        )
    return F.coalesce(
        *rule_matches, F.lit(None).cast("struct<rule: string, verdict: string>")
    )


def compute_host_reputation(
    outcomes_df: DataFrame,
    confidence: float = 0.95,
    suffixes: Collection[str] = COMPOUND_SUFFIXES,
) -> DataFrame:
    """Compute each site's beta posterior, with its mean and lower bound, from ``(site, is_bad)`` rows.

    Counts are aggregated up the hierarchy and priors are propagated down. Pages from one host are not independent
    evidence about its domain, so their effective count is capped at roughly the prior strength, which stops one very
    large host from getting its siblings blocked. Each child's prior excludes its own evidence (leave-one-out) and is
    weakened by the remaining uncertainty in the parent's rate.
    """
    counts_df = aggregate_by(
        outcomes_df,
        ["site"],
        pages="count(*)",
        n="double(count(is_bad))",
        k="double(count_if(is_bad))",
    )
    level_df = counts_df.withColumns(_extract_domain_and_suffix(suffixes))
    child_dfs, strengths = [], []
    for depth, parent_col in enumerate(_HIERARCHY_LEVELS[1:], 1):
        level_df = materialize(level_df)
        strengths.append(estimate_prior_strength(level_df, parent_col))
        child_dfs.append(
            level_df.withColumn(
                "discount", (strengths[-1] + 1) / (strengths[-1] + F.col("n"))
            )
        )
        level_df = aggregate_by(
            child_dfs[-1],
            _HIERARCHY_LEVELS[depth:],
            members="count(*)",
            n="sum(n * discount)",
            k="sum(k * discount)",
        )

    level_df = level_df.withColumns(
        _beta_posterior(F.lit(_CRAWL_RATE), _CRAWL_STRENGTH)
    )
    for child_df, strength, parent_col in reversed(
        list(zip(child_dfs, strengths, _HIERARCHY_LEVELS[1:]))
    ):
        parent_df = level_df.selectExpr(
            parent_col,
            "members AS siblings",
            "alpha AS all_bad",
            "alpha + beta AS all_seen",
        )
        leave_one_out_count = F.expr("all_seen - n * discount")
        prior_rate = F.greatest(
            F.least(
                F.expr("all_bad - k * discount") / leave_one_out_count, F.lit(1 - 1e-9)
            ),
            F.lit(1e-9),
        )
        posterior = _beta_posterior(
            prior_rate,
            strength * leave_one_out_count / (strength + leave_one_out_count + 1),
        )
        level_df = skew_aware_join(
            child_df, materialize(parent_df), [parent_col], "siblings"
        ).withColumns(posterior)
    return level_df.select(
        *_HIERARCHY_LEVELS[:-1],
        "pages",
        "alpha",
        "beta",
        F.expr("alpha / (alpha + beta) AS bad_rate"),
        beta_lower_bound(F.col("alpha"), F.col("beta"), confidence).alias(
            "bad_rate_bound"
        ),
    )


def _extract_domain_and_suffix(suffixes: Collection[str]) -> dict[str, Column]:
    """Extract a site's registered domain and public suffix. An IP address is its own domain, with an empty suffix."""
    suffix = F.substring_index("site", ".", -1)
    domain = F.substring_index("site", ".", -2)
    for num_labels in sorted(
        {known_suffix.count(".") + 1 for known_suffix in suffixes}
    ):
        candidate_suffix = F.substring_index("site", ".", -num_labels)
        is_known_suffix = candidate_suffix.isin(
            [
                known_suffix
                for known_suffix in suffixes
                if known_suffix.count(".") + 1 == num_labels
            ]
        )
        suffix = F.when(is_known_suffix, candidate_suffix).otherwise(suffix)
        domain = F.when(
            is_known_suffix, F.substring_index("site", ".", -num_labels - 1)
        ).otherwise(domain)
    is_ip_address = F.col("site").rlike(r"^\[|^[\d.]+$")
    return {
        "domain": F.when(is_ip_address, F.col("site")).otherwise(domain),
        "suffix": F.when(is_ip_address, "").otherwise(suffix),
        "crawl": F.lit(0),
    }


def _beta_posterior(prior_rate: Column, strength: Column | float) -> dict[str, Column]:
    return {
        "alpha": prior_rate * strength + F.col("k"),
        "beta": (1 - prior_rate) * strength + F.expr("n - k"),
    }


def estimate_prior_strength(child_df: DataFrame, parent_col: str) -> float:
    """Estimate the prior's ``alpha + beta`` by the method of moments, from children with ``k`` bad pages out of ``n``.

    The estimate is the ratio of within-child variance to the variance between children of the same parent
    (Kleinman, 1973), clamped to between 2 and 1,000. A child's weight saturates as its size grows. Defaults to 10
    when there is not enough data.
    """
    rates_df = child_df.where("n > 0").selectExpr(
        parent_col, "n", "k / n AS rate", f"n / (n + {_UNKNOWN_PRIOR}D) AS w"
    )
    parent_stats_df = aggregate_by(
        rates_df,
        [parent_col],
        size="count(*)",
        between="sum(w * rate * rate) - pow(sum(w * rate), 2) / sum(w)",
        of_spread="sum(w) - sum(w * w) / sum(w)",
        of_noise="sum(w / n) - sum(w * w / n) / sum(w)",
        within="sum(w * rate * (1 - rate))",
        freedom="sum(w * (1 - 1 / n))",
    ).where("size > 1")
    ss_between, between_coef, within_coef, ss_within, within_dof = (
        parent_stats_df.select(*map(F.sum, parent_stats_df.columns[2:])).first()
    )
    if ss_between is None or within_dof < 1e-9 or ss_between + ss_within < 1e-9:
        return _UNKNOWN_PRIOR
    within_variance = ss_within / within_dof
    between_variance = (ss_between - within_coef * within_variance) / between_coef
    return (
        min(max(within_variance / between_variance, _WEAKEST_PRIOR), _STRONGEST_PRIOR)
        if between_variance > 0
        else _STRONGEST_PRIOR
    )


def beta_lower_bound(alpha: Column, beta: Column, confidence: float) -> Column:
    """Return the value a beta variable exceeds with probability ``confidence``, by Paulson's cube-root approximation.

    The result is about 0.01 too low for a uniform distribution and becomes more accurate with more evidence.
    """
    z = NormalDist().inv_cdf(confidence)
    beta = F.greatest(beta, F.lit(0.25))
    a, b = 1 / (9 * alpha), 1 / (9 * beta)
    sqrt_discriminant = F.sqrt((1 - a) ** 2 * b + (1 - b) ** 2 * a - z * z * a * b)
    odds = (
        alpha
        / beta
        * (((1 - a) ** 2 - z * z * a) / ((1 - a) * (1 - b) + z * sqrt_discriminant))
        ** 3
    )
    return F.when(1 - a > z * F.sqrt(a), odds / (1 + odds)).otherwise(0.0)


def is_symbol_spam(html_col: str = "html", max_symbol_share: float = 0.1) -> Column:
    """Flag pages whose visible text has too high a share of symbols, as a heuristic label for unreviewed crawls.

    Returns null for pages with no visible text.
    """
    markup_pattern = r"(?is)<(?:(script|style)\b.*?(?:</\1>|\z)|[^<>]*>)"
    visible_text = F.regexp_replace(
        F.regexp_replace(quoted_col(html_col), markup_pattern, ""), r"&#?\w+;", "&"
    )
    symbol_count = F.regexp_count(visible_text, F.lit(r"[!-/:-@\[-`{-~]"))
    return F.try_divide(symbol_count, F.length(visible_text)) > max_symbol_share
