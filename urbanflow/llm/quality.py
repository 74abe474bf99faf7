"""Quality rules for documents, with a verdict on every host.

A document fails on its own when a rule finds it too short or too repetitive,
too full of symbols or of repeated lines.  Some hosts publish little else, and
what such a host's other pages hold is not worth keeping either.  The failure
rate of a host with few pages says little, so each rate is pulled towards the
rate of all hosts by a beta prior that is estimated from the hosts themselves.

Everything here is built-in column functions.  Words are runs of characters
other than space and the control characters 9 to 13.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLANKS = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"

#: A document fails with fewer words than this,
MIN_WORDS = 50
#: with a larger share of its words in repeated three-word windows,
MAX_REPEATED_SHARE = 0.5
#: with more symbols than this for each word,
MAX_SYMBOLS_PER_WORD = 0.25
#: or with a larger share of its lines repeating an earlier one.
MAX_DUPLICATE_LINES = 0.5
#: A host whose shrunk failure rate is higher loses all its documents.
MAX_HOST_FAILURE_RATE = 0.8
#: At most this many rejected hosts are broadcast; more are joined by shuffling.
BROADCAST_HOSTS = 1_000_000


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _repeated_words(words: Column) -> Column:
    """How many words stand in a three-word window that occurs twice or more."""
    def sorted_windows(windows: Column) -> Column:
        return F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def covered(by_hash: Column) -> Column:
        repeated = F.filter(by_hash, lambda w, k: (F.get(by_hash, k - 1)["h"] == w["h"])
                            | (F.get(by_hash, k + 1)["h"] == w["h"]))
        places = F.flatten(F.transform(repeated, lambda w: F.array(w["i"], w["i"] + 1, w["i"] + 2)))
        return F.size(F.array_distinct(places))

    hashes = F.transform(
        F.slice(words, F.lit(1), F.greatest(F.size(words) - 2, F.lit(0))),
        lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)))
    return _let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0))
                .otherwise(_let(sorted_windows(h), covered)))


def measures(text: Column) -> Column:
    """A struct with the counts that the rules use; null text counts as empty."""
    def of_text(t: Column) -> Column:
        lines = F.filter(F.split(t, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
        return _let(F.array_remove(F.split(t, BLANKS), ""), lambda words: F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            F.length(F.regexp_replace(t, f"[^{SYMBOLS}]+", "")).cast("long").alias("n_symbols"),
            _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            _let(lines, F.size).cast("long").alias("n_lines"),
            _repeated_words(words).cast("long").alias("n_repeat_words")))

    return _let(F.coalesce(text, F.lit("")), of_text)


def with_measures(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the column ``quality``: see ``measures``."""
    return docs.withColumn("quality", measures(F.col(f"`{text}`")))


def fails_basics(quality: Column) -> Column:
    """Too short, or more than half of its words in repeated windows."""
    return ((quality["n_words"] < MIN_WORDS)
            | (quality["n_repeat_words"] > MAX_REPEATED_SHARE * quality["n_words"]))


def fails(quality: Column) -> Column:
    """Whether a document breaks any rule."""
    return (fails_basics(quality)
            | (quality["n_symbols"] > MAX_SYMBOLS_PER_WORD * quality["n_words"])
            | (quality["n_dup_lines"] > MAX_DUPLICATE_LINES * quality["n_lines"]))


def host_verdicts(measured: DataFrame, host: str = "source") -> DataFrame:
    """``host, documents, failures, shrunk_rate, rejected`` for each host; a null host gets no row.

    The prior's mean is the failure rate of all documents.  Its strength comes
    from how far the hosts' rates lie apart beyond what chance explains: hosts
    that are much alike pull a small host's rate strongly towards their own.
    """
    hosts = (measured.where(F.col(f"`{host}`").isNotNull())
             .groupBy(F.col(f"`{host}`").alias("host"))
             .agg(F.count(F.lit(1)).alias("documents"),
                  F.sum(fails(F.col("quality")).cast("long")).alias("failures")))
    rate = F.col("failures") / F.col("documents")
    totals = hosts.agg(
        F.sum("documents").alias("n"), F.count(F.lit(1)).alias("hosts"),
        (F.sum("failures") / F.sum("documents")).alias("mean"),
        (F.sum(F.col("failures") * rate) / F.sum("documents")).alias("square"))
    chance = F.col("mean") * (1 - F.col("mean"))
    spread = F.col("square") - F.col("mean") * F.col("mean") - chance * F.col("hosts") / F.col("n")
    strength = F.greatest(F.lit(1.0), chance / F.greatest(spread, F.lit(1e-9)) - 1)
    prior = totals.select(F.struct("mean", strength.alias("strength")).alias("prior"))
    return (hosts.withColumn("prior", prior.scalar())
            .select("host", "documents", "failures",
                    ((F.col("failures") + F.col("prior.mean") * F.col("prior.strength"))
                     / (F.col("documents") + F.col("prior.strength"))).alias("shrunk_rate"))
            .withColumn("rejected", F.col("shrunk_rate") > MAX_HOST_FAILURE_RATE))


def with_verdicts(measured: DataFrame, host: str = "source") -> DataFrame:
    """``measured`` with the boolean ``kept``: the document breaks no rule and its host is not rejected.

    ``measured`` comes from ``with_measures`` and is read more than once;
    checkpoint it first.  A document without a host is judged by itself alone.
    """
    rejected = host_verdicts(measured, host).where("rejected").select(
        F.col("host").alias("_rejected_host")).checkpoint()
    if rejected.count() <= BROADCAST_HOSTS:
        rejected = F.broadcast(rejected)
    joined = measured.join(rejected, F.col(f"`{host}`") == F.col("_rejected_host"), "left")
    return (joined.withColumn("kept", ~fails(F.col("quality")) & F.col("_rejected_host").isNull())
            .drop("_rejected_host"))
