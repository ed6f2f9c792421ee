from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallycast.llm.queries import URL_RULES
from tallycast.llm.url_reputation import (
    beta_lower_bound,
    compute_host_reputation,
    is_symbol_spam,
    classify_urls,
    estimate_prior_strength,
)
from tallycast.operators.bounded import create_local_df
from tests.llm.support import collect_by_id, add_conflicting_columns

# Fictional hosts mapped to (bad page count, labelled page count).
OUTCOMES = {
    **{f"blog{i}.spam.example.co.uk": (18, 20) for i in range(6)},
    **{
        f"{subdomain}.fine{i}.test": (i % 2, 20)
        for i in range(8)
        for subdomain in ("www", "shop", "news")
    },
    "new.example.co.uk": (0, 0),
    "unlucky.fine1.test": (1, 1),
    "hijacked.fine2.test": (3000, 3000),
    "new.fine2.test": (0, 0),
    "192.0.2.7": (0, 3),
}
URL_RULE_CASES = [
    (
        "https://A.Example.NET/en/x?q=/de/#f",
        "a.example.net",
        "/en/x",
        "example.net/en/",
        "allow",
    ),
    ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
    ("http://badexample.net/en/", "badexample.net", "/en/", "net/", "block"),
    ("x://net/", "net", "/", "net/", "block"),
    (
        "http://www.example.com/de/1",
        "www.example.com",
        "/de/1",
        "example.com/de/",
        "block",
    ),
    ("http://example.com/de", "example.com", "/de", None, "allow"),
    ("http://É.org/fr/http://b.net/", "É.org", "/fr/http://b.net/", "org/fr/", "allow"),
    ("http://a.net?next=/", "a.net", "", None, "allow"),
    ("http://planet/\nx", "planet", "/\nx", None, "allow"),
    ("example.net/de/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


@pytest.fixture(scope="module")
def judged(spark):
    labelled = [
        (f"http://{host}/{page}", page < n_bad)
        for host, (n_bad, n) in OUTCOMES.items()
        for page in range(n)
    ]
    unlabelled = [(f"http://user@{host}.:8080/", None) for host in OUTCOMES]
    rows = enumerate(
        [*((url, None) for url, *_ in URL_RULE_CASES), *labelled, *unlabelled]
    )
    pages_df = create_local_df(
        spark,
        [(page_id, *row) for page_id, row in rows],
        "page_id bigint, url string, bad boolean",
    )
    return collect_by_id(
        classify_urls(
            add_conflicting_columns(pages_df, ["host", "id", "site", "verdict"]),
            F.col("bad"),
            URL_RULES,
        )
    )


def test_parses_urls_and_applies_longest_matching_rule(judged):
    assert [
        (url, *judged[page_id][1:5]) for page_id, (url, *_) in enumerate(URL_RULE_CASES)
    ] == URL_RULE_CASES


@pytest.mark.parametrize(
    ("host", "verdict"),
    [
        ("blog0.spam.example.co.uk", "block"),
        ("hijacked.fine2.test", "block"),
        ("unlucky.fine1.test", "allow"),
        ("new.fine2.test", "allow"),
        ("www.fine2.test", "allow"),
    ],
)
def test_hosts_use_domain_prior_and_are_blocked_only_with_sufficient_evidence(
    judged, host, verdict
):
    [row] = [row for row in judged.values() if row.host == f"user@{host}.:8080"]
    assert row.verdict == verdict and 0 <= row.bad_rate_bound <= row.bad_rate <= 1


def test_unseen_host_inherits_domain_rate_without_high_volume_sibling_dominating(
    judged,
):
    rates = {row.host: row.bad_rate for row in judged.values()}
    assert (
        rates["user@new.example.co.uk.:8080"] > 0.7
        and rates["user@new.fine2.test.:8080"] < 0.3
    )


def test_posteriors_match_hierarchical_reference(spark):
    outcomes = {host: counts for host, counts in OUTCOMES.items() if host[0].isalpha()}
    outcomes |= {f"www.site{i}.co.uk": (3 * i, 20) for i in range(4)}

    def get_hierarchy_path(host: str) -> tuple:
        labels = host.split(".")
        suffix_len = 2 if host.endswith("co.uk") else 1
        return (
            "crawl",
            ".".join(labels[-suffix_len:]),
            ".".join(labels[-suffix_len - 1 :]),
            host,
        )

    evidence = defaultdict(float)
    contributions = {}
    strengths = {}
    evidence.update(
        {
            get_hierarchy_path(host): np.array(counts, float)
            for host, counts in outcomes.items()
        }
    )
    for depth in (4, 3, 2):
        level_counts = {
            node: counts for node, counts in evidence.items() if len(node) == depth
        }
        rows = [(node[-2], *counts.tolist()) for node, counts in level_counts.items()]
        strengths[depth] = estimate_prior_strength(
            create_local_df(spark, rows, "parent string, k double, n double"), "parent"
        )
        for node, counts in level_counts.items():
            contributions[node] = (
                counts * (strengths[depth] + 1) / (strengths[depth] + counts[1])
            )
            evidence[node[:-1]] += contributions[node]

    def compute_posterior_counts(node: tuple) -> np.ndarray:
        if len(node) == 1:
            return evidence[node] + [0.1, 1]
        leave_one_out = compute_posterior_counts(node[:-1]) - contributions[node]
        strength = strengths[len(node)]
        return evidence[node] + leave_one_out * strength / (
            strength + leave_one_out[1] + 1
        )

    pages = [
        (host, page < n_bad if n else None)
        for host, (n_bad, n) in outcomes.items()
        for page in range(n or 1)
    ]
    for host, row in collect_by_id(
        compute_host_reputation(
            create_local_df(spark, pages, "site string, is_bad boolean")
        )
    ).items():
        assert [row.alpha, row.alpha + row.beta] == pytest.approx(
            compute_posterior_counts(get_hierarchy_path(host))
        )


def test_rule_length_tie_prefers_longer_host_on_very_large_page(spark):
    row = (
        1,
        "http://" + "a." * 200_000 + "b.org/xy" + "z" * 10**6,
        "<p>" + "word " * 400_000,
    )
    pages_df = create_local_df(spark, [row], "page_id bigint, url string, html string")
    actual = classify_urls(
        pages_df, is_symbol_spam(), {"org/xy": "allow", "b.org/": "block"}
    ).first()
    assert (actual.rule, actual.verdict, len(actual.path)) == (
        "b.org/",
        "block",
        10**6 + 3,
    )


def test_extracts_domains_using_public_suffix_list(spark):
    sites = [
        ("a.b.example.co.uk", True),
        ("co.uk", None),
        ("localhost", False),
        ("192.0.2.7", False),
        ("", None),
    ]
    actual = collect_by_id(
        compute_host_reputation(
            create_local_df(spark, sites, "site string, is_bad boolean")
        )
    )
    assert [actual[site][1:3] for site, _ in sites] == [
        ("example.co.uk", "co.uk"),
        ("co.uk", "co.uk"),
        ("localhost", "localhost"),
        ("192.0.2.7", ""),
        ("", ""),
    ]


def test_recovers_prior_strength_from_simulated_data(spark):
    rng = np.random.default_rng(0)
    parents = rng.integers(10, size=4000)
    n = rng.integers(1, 80, 4000)
    means = (parents + 2) / 15
    k = rng.binomial(n, rng.beta(20 * means, 20 * (1 - means)))
    counts_df = create_local_df(
        spark,
        zip(parents.tolist(), n.tolist(), k.tolist()),
        "parent int, n double, k double",
    )
    assert estimate_prior_strength(counts_df, "parent") == pytest.approx(20, rel=0.15)


def test_beta_lower_bound_approximates_simulated_quantile(spark):
    shapes = [
        (0.05, 9.0),
        (1.0, 1.0),
        (1.5, 9.5),
        (4.0, 2.0),
        (30.0, 70.0),
        (3000.0, 0.01),
    ]
    lower_bound = beta_lower_bound(F.col("a"), F.col("b"), 0.95)
    for a, b, actual in (
        create_local_df(spark, shapes, "a double, b double")
        .select("*", lower_bound)
        .collect()
    ):
        simulated = np.quantile(np.random.default_rng(0).beta(a, b, 200_000), 0.05)
        assert actual == pytest.approx(simulated, abs=0.001 + 0.025 / (a + b))


def test_symbol_spam_detection_uses_only_visible_text(spark):
    pages = [
        "<script>if(a<b){x=[];}</script><p class='a-b'>Plain words, and some more of them &amp; so on.</p>",
        "<p>buy$$$ now!!! cheap&amp;&amp;&amp;</p>",
        "<style>never closed {;;;}",
        None,
    ]
    result_df = create_local_df(
        spark, [(page,) for page in pages], "html string"
    ).select(is_symbol_spam())
    assert [row[0] for row in result_df.collect()] == [False, True, None, None]
