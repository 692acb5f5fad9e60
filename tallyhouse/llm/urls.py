"""URL filtering by explicit rules and host reputation, using only Spark built-in functions.

A host's bad-page rate is unreliable when few of its pages are labelled, so rates are smoothed hierarchically: each
host is shrunk towards its registered domain, each domain towards its suffix, and each suffix towards the global rate.
The parent's estimate is the mean of a beta prior, which is updated with the child's own labels. Prior strength is
estimated per level from the variance between siblings. A host is blocked only if its posterior lower bound exceeds
the threshold.
"""

from collections.abc import Collection
from dataclasses import dataclass
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.naming import named_exprs
from tallyhouse.llm.frames import quoted_column, pack_columns, unpack_columns
from tallyhouse.operators.joins import lookup_join
from tallyhouse.scratch import materialize

# Common two-label public suffixes, under which anyone can register a name. Every TLD also counts as a suffix.
TWO_LABEL_SUFFIXES = """ac.jp ac.uk blogspot.com co.in co.jp co.kr co.nz co.uk co.za com.ar com.au com.br com.cn com.mx
    com.tr edu.au github.io gov.uk ne.jp net.au org.au org.uk""".split()
HOST_LEVELS = ("suffix", "domain", "host")
# Minimum and maximum prior strength, as a pseudo-count of pages.
PRIOR_STRENGTH_RANGE = (2.0, 1000.0)
DEFAULT_PRIOR_STRENGTH = 10.0
# DNS names have at most 127 labels, so the same limit applies to rules.
_MAX_RULE_LABELS = 127
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``. Empty if absent."""
    return F.translate(
        F.regexp_extract(F.nvl(url, F.lit("")), "://([^/?#]*)", 1), _UPPER, _LOWER
    )


def extract_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``. Empty if absent."""
    return F.regexp_extract(F.nvl(url, F.lit("")), "://[^/?#]*([^?#]*)", 1)


def _last_host_labels(count: Column | int) -> Column:
    """Return the last ``count`` labels of ``host``, stripped of user info, port and trailing dot."""
    hostname = F.regexp_replace("host", r"^.*@|\.?(:\d*)?$", "")
    return F.call_function("substring_index", hostname, F.lit("."), -F.lit(count))


def _with_domain_and_suffix(hosts: DataFrame, suffixes: Collection[str]) -> DataFrame:
    """Add the ``domain`` and ``suffix`` of each ``host``. An IP address is its own domain, with an empty suffix."""
    n_labels = F.lit(1)
    for count in sorted({suffix.count(".") + 1 for suffix in suffixes}):
        n_labels = F.when(_last_host_labels(count).isin(*suffixes), count).otherwise(
            n_labels
        )
    is_ip_address = _last_host_labels(4).rlike(r"^(\d+(\.\d+){3}|\[.*\])$")
    return hosts.withColumns(
        {
            "domain": _last_host_labels(
                F.when(is_ip_address, 4).otherwise(n_labels + 1)
            ),
            "suffix": F.when(is_ip_address, "").otherwise(_last_host_labels(n_labels)),
        }
    )


@dataclass(frozen=True)
class HostReputation:
    """Fitted model: the ``overall`` bad-page rate, plus the prior strength and materialized label counts per level."""

    overall: float
    strengths: dict[str, float]
    counts: dict[str, DataFrame]
    suffixes: Collection[str]

    def posteriors(self, hosts: DataFrame, confidence: float = 0.95) -> DataFrame:
        """Add ``bad_rate`` (the posterior mean) and ``bad_rate_low`` to each distinct ``host``, labelled or not.

        ``bad_rate_low`` is the one-sided lower credible bound at ``confidence``, using the normal approximation to
        the beta distribution.
        """
        estimates = _with_domain_and_suffix(hosts, self.suffixes).withColumn(
            "bad_rate", F.lit(self.overall)
        )
        for level in HOST_LEVELS:
            estimates = lookup_join(
                estimates, self.counts[level], [level], spread_by="host", how="left"
            )
            strength = self.strengths[level]
            effective_count = F.nvl("labelled", F.lit(0)) + strength
            mean = (
                F.nvl("bad", F.lit(0)) + strength * F.col("bad_rate")
            ) / effective_count
            estimates = estimates.withColumns(
                {"bad_rate": mean, "evidence": effective_count}
            ).drop("labelled", "bad")
        margin = NormalDist().inv_cdf(confidence) * F.expr(
            "sqrt(bad_rate * (1 - bad_rate) / (evidence + 1))"
        )
        lower_bound = F.greatest(F.col("bad_rate") - margin, F.lit(0.0))
        return estimates.select(
            *hosts.columns, "bad_rate", lower_bound.alias("bad_rate_low")
        )


def fit_reputation(
    labelled_pages: DataFrame,
    url_column: str = "url",
    bad_column: str = "bad",
    suffixes: Collection[str] = TWO_LABEL_SUFFIXES,
) -> HostReputation:
    """Count labelled pages by host, domain and suffix, and estimate the prior strength of each level.

    Each row is one observation, including duplicates. Rows with a null label or no host are dropped. With no
    observations, every host gets a rate of 0.5.
    """
    pages = labelled_pages.select(
        extract_host(quoted_column(url_column, "string")).alias("host"),
        quoted_column(bad_column, "boolean").alias("bad"),
    )
    hosts = pages.filter("bad IS NOT NULL AND host != ''").groupBy("host")
    hosts = materialize(
        _with_domain_and_suffix(
            hosts.agg(*named_exprs(labelled="count(*)", bad="count_if(bad)")), suffixes
        ),
        "hosts",
    )
    sum_exprs = named_exprs(labelled="sum(labelled)", bad="sum(bad)")
    n_labelled, n_bad = hosts.agg(*sum_exprs).first()
    strengths, counts = {}, {}
    for level, parent in zip(HOST_LEVELS, (F.lit(""), *map(F.col, HOST_LEVELS))):
        level_counts = materialize(
            hosts.groupBy(level, parent.alias("parent")).agg(*sum_exprs), level
        )
        strengths[level], counts[level] = _estimate_prior_strength(
            level_counts
        ), level_counts.drop("parent")
    return HostReputation(
        ((n_bad or 0) + 1) / ((n_labelled or 0) + 2), strengths, counts, suffixes
    )


def _estimate_prior_strength(level_counts: DataFrame) -> float:
    """Estimate the beta-binomial ``alpha + beta`` by the method of moments, pooled over a level's parent groups.

    Compares the variance between sibling rates with the variance expected from sampling alone.
    """
    parent_stats = level_counts.groupBy("parent").agg(
        *named_exprs(
            size="count(*)",
            pages="double(sum(labelled))",
            bad="double(sum(bad))",
            explained="sum(pow(bad, 2) / labelled)",
            squared_pages="sum(pow(labelled, 2))",
        )
    )
    between_var, within_var, effective_size = (
        parent_stats.filter("size > 1")
        .selectExpr(
            "try_divide(sum(explained - bad * bad / pages), sum(size - 1))",
            "try_divide(sum(bad - explained), sum(pages - size))",
            "try_divide(sum(pages - squared_pages / pages), sum(size - 1))",
        )
        .first()
    )
    lower, upper = PRIOR_STRENGTH_RANGE
    if between_var is None or within_var is None:
        return DEFAULT_PRIOR_STRENGTH
    return (
        upper
        if between_var <= within_var
        else round(
            min(
                max(effective_size * within_var / (between_var - within_var), lower),
                upper,
            ),
            6,
        )
    )


def classify_urls(
    pages: DataFrame,
    reputation: HostReputation,
    rules: DataFrame,
    max_bad_rate: float = 0.5,
    confidence: float = 0.95,
    url_column: str = "url",
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` (``allow`` or ``block``), ``bad_rate`` and ``bad_rate_low``.

    ``rules`` has columns ``host``, ``path`` and ``verdict``. A rule matches its host and all subdomains when its path
    is a prefix of the URL's path. The longest match takes precedence, and ``block`` wins ties. If no rule matches, a
    page is blocked when its host's ``bad_rate_low`` exceeds ``max_bad_rate``. Reputation and candidate rules are
    computed once per host, and the pages of skewed hosts are spread across partitions.

    A URL that is null, empty or lacks ``://`` gets an empty host and path and the overall rate. URLs are never
    truncated. Every row is classified, including duplicates, and input columns are preserved unless overwritten.
    """
    url = quoted_column(url_column, "string")
    parsed = pack_columns(pages, host=extract_host(url), path=extract_path(url))
    hosts = materialize(
        parsed.groupBy("host").agg(*named_exprs(n_pages="count(*)")), "hosts"
    )
    host_lookup = reputation.posteriors(hosts, confidence).join(
        _match_rules_to_hosts(hosts, rules), "host", "left"
    )
    classified = lookup_join(
        parsed,
        materialize(host_lookup, "judged"),
        ["host"],
        "string(row)",
        how="left",
        matches="n_pages",
    )
    reputation_verdict = F.when(
        F.col("bad_rate_low") > max_bad_rate, "block"
    ).otherwise("allow")
    classified = classified.withColumn(
        "winner", F.expr("get(filter(fitting, r -> startswith(path, r.prefix)), 0)")
    )
    classified = classified.withColumns(
        {
            "rule": F.col("winner.rule"),
            "verdict": F.nvl("winner.verdict", reputation_verdict),
        }
    )
    return unpack_columns(
        classified, "host", "path", "rule", "verdict", "bad_rate", "bad_rate_low"
    )


def _match_rules_to_hosts(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """Collect the rules that match each host into the ``fitting`` array, in order of precedence."""
    label_counts = f"sequence(1, least(size(split(host, '[.]')), {_MAX_RULE_LABELS}))"
    host_suffixes = hosts.select(
        "host",
        *named_exprs(
            ending=f"explode(transform({label_counts}, n -> substring_index(host, '.', -n)))"
        ),
    )
    verdict_expr = "if(verdict IN ('allow', 'block'), verdict, raise_error('A rule must allow or block'))"
    rules = rules.select(
        *named_exprs(
            ending=f"translate(host, '{_UPPER}', '{_LOWER}')",
            prefix="nvl(path, '')",
            verdict=verdict_expr,
        )
    )
    rule_struct = "struct(length(ending || prefix) AS length, verdict, ending || prefix AS rule, prefix)"
    return (
        host_suffixes.join(rules, "ending")
        .groupBy("host")
        .agg(*named_exprs(fitting=f"sort_array(collect_set({rule_struct}), false)"))
    )
