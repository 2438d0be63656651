"""URL filtering by explicit rules, falling back to an empirical Bayes host reputation.

Each host's bad-page rate has a beta prior centred on the estimate for its registered domain. The domain's prior is
centred on its public suffix, and the suffix's on the global rate. The prior strength at each level is estimated from
the variance between its members, so hosts with few labelled pages shrink towards their domain, while hosts with many
rely on their own data. Only built-in Spark expressions are used.
"""

from collections.abc import Sequence
from statistics import NormalDist
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from helioframe.llm.frames import text_or_empty
from helioframe.operators.joins import join_lookup
from helioframe.operators.reuse import materialize, scratch_tables

ALLOW, BLOCK = "allow", "block"

# Common two-label public suffixes. For all other hosts, the suffix is the last label.
MULTI_LABEL_SUFFIXES = tuple(
    "ac.uk co.uk gov.uk org.uk com.au net.au org.au com.br com.cn co.in co.jp co.kr com.mx co.nz com.tr co.za "
    "blogspot.com github.io".split()
)
# URL keywords that indicate gambling, drugs, pornography or link farms.
SPAM_WORDS = tuple(
    "adult ads bets betting casino escort payday pills poker porn spam viagra xxx".split()
)

_URL_PATTERN = r"://([^/?#]*)([^?#]*)"
# Prior strength as a pseudo-count of pages. The default applies when it cannot be estimated.
_MIN_STRENGTH = 2.0
_MAX_STRENGTH = 200.0
_DEFAULT_STRENGTH = 10.0


class UrlRule(NamedTuple):
    """An allow or block rule that matches on host (including subdomains) and path prefix."""

    verdict: str
    host: str
    path: str


def filter_urls(
    pages: DataFrame,
    is_bad: Column,
    rules: Sequence[UrlRule] = (),
    max_bad_rate: float = 0.5,
    confidence: float = 0.95,
    multi_label_suffixes: Sequence[str] = MULTI_LABEL_SUFFIXES,
    url_col: str = "url",
) -> DataFrame:
    """Add or overwrite ``host``, ``path``, ``bad_rate``, ``bad_rate_floor``, ``rule`` and ``verdict``.

    ``is_bad`` is each page's label, or null if unlabelled. The longest matching rule applies, with ties broken by
    rule order. If no rule matches, a page is blocked when its host's bad-page rate exceeds ``max_bad_rate`` at the
    given ``confidence``, that is, when the posterior lower bound ``bad_rate_floor`` exceeds it.

    URLs that are null or lack ``://`` get an empty host and path, and share one reputation. There is no limit on URL
    length. Duplicate rows are each counted and returned with a verdict and their other columns. If there are no
    labels, only rules can block a page. Empty input produces empty output.
    """
    url = text_or_empty(url_col)
    host = F.translate(
        F.regexp_extract(url, _URL_PATTERN, 1), ascii_uppercase, ascii_lowercase
    )
    reputations = compute_host_reputations(
        pages.select(host.alias("host"), is_bad.alias("is_bad")),
        confidence,
        multi_label_suffixes,
    )
    parsed = pages.withColumns(
        {"host": host, "path": F.regexp_extract(url, _URL_PATTERN, 2)}
    )
    scored = join_lookup(
        parsed.drop("bad_rate", "bad_rate_floor"), reputations, ["host"]
    )

    default_rule = F.lit(None).cast("string")
    default_verdict = F.when(F.col("bad_rate_floor") > max_bad_rate, BLOCK).otherwise(
        ALLOW
    )
    sorted_rules = sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    return scored.withColumns(
        {
            "rule": F.coalesce(
                *(
                    F.when(_matches_rule(rule), rule.host + rule.path)
                    for rule in sorted_rules
                ),
                default_rule,
            ),
            "verdict": F.coalesce(
                *(F.when(_matches_rule(rule), rule.verdict) for rule in sorted_rules),
                default_verdict,
            ),
        }
    )


def compute_host_reputations(
    page_labels: DataFrame,
    confidence: float = 0.95,
    multi_label_suffixes: Sequence[str] = MULTI_LABEL_SUFFIXES,
) -> DataFrame:
    """Compute the posterior mean ``bad_rate`` and lower bound ``bad_rate_floor`` per ``host`` from ``is_bad``."""
    counts = page_labels.groupBy("host").agg(
        F.count("is_bad").alias("pages"), F.count_if("is_bad").alias("bad")
    )
    sum_exprs = (F.sum("pages").alias("pages"), F.sum("bad").alias("bad"))
    with scratch_tables(page_labels.sparkSession) as store:
        hosts = store(
            counts.withColumns(_parse_domain_parts(F.col("host"), multi_label_suffixes))
        )
        domains = store(hosts.groupBy("suffix", "domain").agg(*sum_exprs))
        page_count, bad_count = domains.agg(*sum_exprs).first()
        global_rate = ((bad_count or 0) + 1) / ((page_count or 0) + 2)
        level_counts = (
            domains.groupBy("suffix")
            .agg(*sum_exprs)
            .withColumn("prior", F.lit(global_rate))
        )
        for join_key, child_counts in (("suffix", domains), ("domain", hosts)):
            priors = store(
                _shrink_to_prior(level_counts).select(
                    join_key, F.col("bad_rate").alias("prior")
                )
            )
            level_counts = join_lookup(child_counts, priors, [join_key])
        lower_bound = _lower_bound(
            F.col("bad_rate"), F.col("weight"), NormalDist().inv_cdf(confidence)
        )
        return materialize(
            _shrink_to_prior(level_counts).select(
                "host", "bad_rate", lower_bound.alias("bad_rate_floor")
            )
        )


def looks_like_spam(url: Column, html: Column) -> Column:
    """Return a heuristic label for unlabelled pages: true if the URL has a spam keyword or the text is symbol-heavy.

    The label is null if ``html`` is null.
    """
    text = F.regexp_replace(
        html, r"(?is)<(script|style)\b.*?(?:</\1|\z)|<[^<>]*>|&#?\w+;", ""
    )
    symbol_count = F.length(text) - F.length(F.regexp_replace(text, r"[#*$%|!]+", ""))
    has_spam_word = F.coalesce(
        url.rlike(f"(?i)(?<![a-z])(?:{'|'.join(SPAM_WORDS)})(?![a-z])"), F.lit(False)
    )
    return F.when(
        html.isNotNull(), has_spam_word | (20 * symbol_count > F.length(text))
    )


def _matches_rule(rule: UrlRule) -> Column:
    host = F.col("host")
    return ((host == rule.host) | host.endswith(f".{rule.host}")) & F.col(
        "path"
    ).startswith(rule.path)


def _parse_domain_parts(
    host: Column, multi_label_suffixes: Sequence[str]
) -> dict[str, Column]:
    """Extract a host's public ``suffix`` and registered ``domain``. An IP address is treated as its own domain."""
    hostname = F.regexp_replace(host, r"^.*@|\.?(?::\d*)?$", "")
    is_ip_address = hostname.rlike(r"^(?:[\d.]+|\[.*\])$")
    has_multi_label_suffix = F.substring_index(hostname, ".", -2).isin(
        *multi_label_suffixes
    )

    def get_trailing_labels(count: int) -> Column:
        return F.when(
            has_multi_label_suffix, F.substring_index(hostname, ".", -count - 1)
        ).otherwise(F.substring_index(hostname, ".", -count))

    return {
        "suffix": F.when(is_ip_address, "").otherwise(get_trailing_labels(1)),
        "domain": F.when(is_ip_address, F.concat(F.lit("@"), hostname)).otherwise(
            get_trailing_labels(2)
        ),
    }


def _shrink_to_prior(counts: DataFrame) -> DataFrame:
    """Add the beta posterior's mean ``bad_rate`` and effective sample size ``weight`` from counts and a ``prior``.

    The prior strength is estimated by the method of moments from the overdispersion relative to a binomial.
    """
    page_count = F.col("pages").cast("double")
    bad_count = F.col("bad")
    prior = F.col("prior")
    variance = prior * (1 - prior)
    excess_variance = (
        (bad_count - page_count * prior) ** 2 - page_count * variance
    ) / (page_count * (page_count - 1))
    (correlation,) = (
        counts.where(page_count > 1)
        .agg(F.try_divide(F.sum(excess_variance), F.sum(variance)))
        .first()
    )
    if correlation is None:
        strength = _DEFAULT_STRENGTH
    else:
        strength = max(1 / max(correlation, 1 / (_MAX_STRENGTH + 1)) - 1, _MIN_STRENGTH)
    return counts.withColumns(
        {
            "bad_rate": (bad_count + strength * prior) / (page_count + strength),
            "weight": page_count + strength,
        }
    )


def _lower_bound(mean: Column, weight: Column, z_score: float) -> Column:
    """Approximate a beta quantile with the Wilson score lower bound, since Spark has no inverse beta CDF."""
    correction = z_score**2 / (weight + 1)
    return (
        mean
        + correction / 2
        - F.sqrt(correction * mean * (1 - mean) + correction**2 / 4)
    ) / (1 + correction)
