"""Reducing links to their domain label.

A link's domain is the label just left of its public suffix: for
``news.beta.co.uk`` it is ``beta``.  The suffix comes from a public-suffix
rule table (plain, wildcard and exception rules), by the longest matching
ending in labels.

The work is done on counts, not posts: linked posts are first counted per
(place, host), partially aggregated before the shuffle; each count row's
host endings are exploded and joined with the small rule table, and the
best rule is picked per row.  The rows stay partitioned by (place, host)
throughout, so the pick needs no extra shuffle.  Per-post output resolves
post rows grouped by (id, place, host) the same way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placelens.functions import is_whole_host, url_host
from placelens.operators.posts import linked_posts


def suffix_rules(raw_rules: DataFrame) -> DataFrame:
    """Clean typed rules from the raw suffix list.

    Lines are trimmed; empty lines and '//' comments give no row.  kind is
    'exception' ('!x'), 'wildcard' ('*.x') or 'plain'; suffix is the rule
    lower-cased without its marker; labels counts its dot-separated labels.
    """
    rule = F.regexp_replace(F.col("rule"), r"^\s+|\s+$", "")
    kept = raw_rules.select("line_no", rule.alias("rule")).where(
        (F.col("rule") != "") & ~F.col("rule").startswith("//"))
    kind = (F.when(F.col("rule").startswith("!"), "exception")
            .when(F.col("rule").startswith("*."), "wildcard")
            .otherwise("plain"))
    suffix = F.lower(F.regexp_replace(F.col("rule"), r"^(!|\*\.)", ""))
    return (kept.select(F.col("line_no").cast("int").alias("line_no"),
                        kind.alias("kind"), suffix.alias("suffix"))
            .withColumn("labels", F.size(F.split("suffix", r"\.")).cast("int")))


def resolve_domains(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``domain`` to rows that carry a ``host``; rows without a domain drop.

    Per matching rule, an ending of k labels gives: plain, a suffix of k
    labels; wildcard, k + 1 labels when the host has more than k; exception,
    k - 1 labels and precedence over a wildcard of the same length.  Without a
    match the suffix is the last label.  IPv4 and one-label hosts are their
    own domain; a host that is all suffix has none.

    The rows' endings are exploded, joined with the small rule table and
    grouped back on all of the rows' columns.  When ``df`` is an aggregate
    keyed by host (such as counts per place and host) it is already
    partitioned that way, so the regrouping needs no shuffle.
    """
    cols = df.columns
    labels = F.split(F.col("host"), r"\.")
    n = F.size(labels)
    endings = df.select(
        *cols, n.alias("_n"),
        F.posexplode(F.transform(F.sequence(F.lit(1), n),
                                 lambda k: F.array_join(F.slice(labels, n - k + 1, k), ".")))
        .alias("_k0", "_ending"))
    table = rules.select(F.col("suffix").alias("_ending"), F.col("kind").alias("_kind")).distinct()
    matched = endings.join(table, "_ending", "left")
    k = F.col("_k0") + 1
    kind = F.col("_kind")
    applies = kind.isNotNull() & ((kind != "wildcard") | (F.col("_n") > k))
    # Longest matching ending first; an exception beats a wildcard of the same
    # length.  The score orders (length, exception) and fixes the suffix.
    match_len = F.when(kind == "wildcard", k + 1).otherwise(k)
    score = F.when(applies, match_len * 2 + F.when(kind == "exception", 1).otherwise(0))
    suffix_len = (F.when(kind == "exception", k - 1)
                  .when(kind == "wildcard", k + 1)
                  .otherwise(k))
    best = matched.groupBy(*cols, "_n").agg(F.max_by(suffix_len, score).alias("_s"))
    pos = F.col("_n") - F.coalesce(F.col("_s"), F.lit(1))
    domain = (F.when(is_whole_host(F.col("host")), F.col("host"))
              .when(pos >= 1, F.element_at(F.split(F.col("host"), r"\."), pos)))
    return best.select(*cols, domain.alias("domain")).where(F.col("domain").isNotNull())


def host_domains(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """Map each distinct host (column ``host``) to its domain label."""
    distinct = hosts.select("host").where(F.col("host") != "").distinct()
    return resolve_domains(distinct, rules)


def post_hosts(posts: DataFrame) -> DataFrame:
    """Linked US posts with the host of their first link (no row without a host)."""
    linked = linked_posts(posts)
    host = url_host(F.col("first_url"))
    return (linked.select("id", "place", host.alias("host"))
            .where(F.col("host").isNotNull() & (F.col("host") != "")))


def post_domains(posts: DataFrame, rules: DataFrame) -> DataFrame:
    """One row per linked post row whose first link yields a domain.

    Rows are grouped by (id, place, host) with their number of copies, the
    domains are resolved on those groups (already partitioned for it), and
    each group is expanded back to its copies.  The posts are read once and
    no join with a host map is needed.
    """
    rows = (post_hosts(posts).groupBy("id", "place", "host")
            .agg(F.count(F.lit(1)).alias("_copies")))
    resolved = resolve_domains(rows, rules)
    return (resolved.select("id", "place", "domain",
                            F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int")))
                            .alias("_copy"))
            .drop("_copy"))


def domains_by_place(posts: DataFrame, rules: DataFrame) -> DataFrame:
    """Linked posts per (place, domain), counting only each post's first link.

    Posts are first counted per (place, host), so a busy place or host is
    reduced map-side before anything is shuffled; only those counts meet the
    host map.
    """
    per_host = (post_hosts(posts).groupBy("place", "host")
                .agg(F.count(F.lit(1)).alias("n")))
    return (resolve_domains(per_host, rules)
            .groupBy("place", F.col("domain").alias("item"))
            .agg(F.sum("n").alias("freq")))
