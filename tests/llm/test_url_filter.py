from collections import Counter

from pyspark.sql import functions as F

from helioframe.llm.queries import URL_RULES
from helioframe.llm.url_filter import filter_urls, looks_like_spam
from helioframe.sources.tables import create_small_dataframe
from tests.llm.support import uses_python_workers, with_clashing_columns

# All URLs are synthetic test data.
URL_RULE_CASES = [
    (None, "", "", None, "allow"),
    ("example.net/en/", "", "", None, "allow"),
    (
        "http://A.Example.NET/en/x?y#z",
        "a.example.net",
        "/en/x",
        "example.net/en/",
        "allow",
    ),
    ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
    ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
    ("http://myexample.net/en/", "myexample.net", "/en/", "net/", "block"),
    ("http://example.net?to=http://b.org/fr/", "example.net", "", None, "allow"),
    ("x://Éa.ORG/fr/\nb", "Éa.org", "/fr/\nb", "org/fr/", "allow"),
    ("https://example.com/de", "example.com", "/de", None, "allow"),
    (
        "https://example.com/de/" + "x" * 500_000,
        "example.com",
        "/de/" + "x" * 500_000,
        "example.com/de/",
        "block",
    ),
]


def test_applies_longest_matching_rule_to_edge_case_urls(spark):
    pages = create_small_dataframe(
        spark, [row[:1] for row in URL_RULE_CASES], "url string"
    )
    null_label = F.lit(None).cast("boolean")
    result = filter_urls(
        with_clashing_columns(pages, "host", "bad_rate", "verdict", "pages"),
        null_label,
        URL_RULES,
    )
    assert Counter(
        map(tuple, result.select("url", "host", "path", "rule", "verdict").collect())
    ) == Counter(URL_RULE_CASES)
    assert not uses_python_workers(result)
    assert filter_urls(pages.limit(0), null_label, URL_RULES).collect() == []


def test_hosts_with_few_labels_shrink_toward_domain_bad_rate(spark):
    labels_by_host = {
        f"h{host}.site{site}.co.uk": [True, *[False] * 19]
        for site in range(6)
        for host in range(4)
    }
    labels_by_host |= {
        f"h{host}.farm.co.uk": [False, *[True] * 19] for host in range(4)
    }
    labels_by_host |= {
        "new.farm.co.uk:8080": [None],
        "new.site0.co.uk": [None],
        "once.site1.co.uk": [True],
    }
    labels_by_host |= {"rogue.site2.co.uk": [True] * 60, "10.0.0.1": [False]}
    rows = [
        (f"http://{host}/", is_bad)
        for host, labels in labels_by_host.items()
        for is_bad in labels
    ]
    pages = create_small_dataframe(spark, rows, "url string, bad boolean")
    hosts = {row.host: row for row in filter_urls(pages, F.col("bad")).collect()}

    blocked_hosts = {host for host, row in hosts.items() if row.verdict == "block"}
    assert blocked_hosts - {"new.farm.co.uk:8080"} == {
        "rogue.site2.co.uk",
        *(f"h{host}.farm.co.uk" for host in range(4)),
    }
    assert (
        hosts["new.site0.co.uk"].bad_rate < 0.1
        and hosts["new.farm.co.uk:8080"].bad_rate > 0.9
    )
    assert hosts["h0.site1.co.uk"].bad_rate < hosts["once.site1.co.uk"].bad_rate < 0.5
    assert all(0 <= row.bad_rate_floor < row.bad_rate for row in hosts.values())


def test_spam_heuristic_labels_pages_by_url_and_text(spark):
    rows = [
        ("http://best-casino.test/", "<p>Welcome"),
        ("http://roads.test/", "<style>*{color:#fff}</style><p>Roads &#38; rails"),
        (None, "<p>win$$$ now###"),
        ("http://casino.test/", None),
    ]
    labelled_df = create_small_dataframe(spark, rows, "url string, html string").select(
        looks_like_spam(F.col("url"), F.col("html"))
    )
    assert [row[0] for row in labelled_df.collect()] == [True, False, True, None]
