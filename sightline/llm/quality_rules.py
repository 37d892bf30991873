"""A ledger of quality rules: each rule is evaluated once per document and stored as one bit.

Policies are versioned sets of rules.  Deciding what a policy keeps, or what it would keep without one of
its rules, only reads the stored bits, never the texts again.  Everything here is DataFrame functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sightline.llm.frames import without

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 5  # words

#: Each rule names what a failing document is like; its place in the list is its bit.
RULES: dict[str, str] = {
    "too_short": "n_words < 10",
    "repeats_itself": "100 * n_repeat_words > 20 * n_words",
    "full_of_symbols": "5 * n_symbols > n_words",
    "shouts": "5 * n_shouts > n_words",
    "repeats_lines": "100 * n_dup_lines > 30 * n_lines",
    "odd_word_length": "word_chars < 2 * n_words or word_chars > 25 * n_words",
}

#: Rules of each version; a version never changes once documents were filtered by it.
POLICIES: dict[str, list[str]] = {
    "base": ["too_short", "repeats_itself"],
    "2025-1": ["too_short", "repeats_itself", "full_of_symbols", "shouts"],
    # Repeated lines are taken out by line deduplication, so they are no reason to lose a document.
    "2025-2": ["too_short", "repeats_itself", "full_of_symbols", "shouts", "odd_word_length"],
}
CURRENT = "2025-2"

MEASURES = ["n_words", "word_chars", "n_symbols", "n_shouts", "n_lines", "n_dup_lines", "n_repeat_words"]


def mask(rules: list[str]) -> int:
    """The bits of these rules."""
    return sum(1 << list(RULES).index(r) for r in rules)


def _without(text: Column, parts) -> Column:
    return reduce(lambda t, p: F.replace(t, F.lit(p), F.lit("")), parts, text)


def _count_repeats(rows: DataFrame) -> DataFrame:
    """Add ``_repeated``: how many of ``_words`` lie in windows that stand in the text twice or more.

    Windows are 64-bit hashes, compared within one text only.  A text whose windows all differ, as most do,
    is done after that test; in others, sorting brings equal windows side by side.
    """
    n, hashes = F.size("_words"), F.col("_windows")
    window = lambda i: F.xxhash64(*[F.get(F.col("_words"), i + k) for k in range(REPEAT_WINDOW)])
    rows = rows.withColumn("_windows", F.when(n >= REPEAT_WINDOW, F.transform(F.sequence(F.lit(0), n - REPEAT_WINDOW), window)))
    rows = rows.withColumn("_sorted", F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    near = lambda k: F.get(F.col("_sorted"), k)["h"]
    equal = lambda x, k: F.coalesce(x["h"] == near(k - 1), F.lit(False)) | F.coalesce(x["h"] == near(k + 1), F.lit(False))
    rows = rows.withColumn("_places", F.sort_array(F.transform(F.filter("_sorted", equal), lambda x: x["i"])))
    gap = lambda i, k: F.least(F.lit(REPEAT_WINDOW), F.coalesce(F.get(F.col("_places"), k + 1) - i, F.lit(REPEAT_WINDOW)))
    total = F.aggregate(F.transform("_places", gap), F.lit(0).cast("long"), lambda a, x: a + x)
    return rows.withColumn("_repeated", F.coalesce(total, F.lit(0).cast("long"))).drop("_windows", "_sorted", "_places")


def quality_ledger(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Every document with its measurements and ``failed``, one bit for each rule of :data:`RULES`.

    Words are runs between white space, lines end at line feeds.  A null text has no words and fails
    ``too_short``.  Existing columns of the same names are replaced; repeated rows each get their own entry.
    """
    rows = without(docs, [*MEASURES, "failed"])
    text = F.coalesce(F.col(f"`{text_col}`"), F.lit(""))
    spaced = reduce(lambda t, c: F.replace(t, F.lit(c), F.lit(" ")), "\t\n\x0b\f\r", text)
    rows = _count_repeats(rows.withColumn("_words", F.array_remove(F.split(spaced, " "), "")))
    rows = rows.withColumn("_lines", F.filter(F.split(text, "\n"), lambda x: F.length(F.trim(x, F.lit(" \t\x0b\f\r"))) > 0))
    rows = rows.select(
        *[F.col(f"`{c}`") for c in rows.columns if c not in ("_words", "_repeated", "_lines")],
        F.size("_words").cast("long").alias("n_words"),
        F.length(_without(spaced, " ")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(_without(text, list(SYMBOLS)))).cast("long").alias("n_symbols"),
        ((F.length(text) - F.length(_without(text, ["!!"]))) / 2).cast("long").alias("n_shouts"),
        F.size("_lines").cast("long").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.col("_repeated").alias("n_repeat_words"))
    bits = [F.when(F.expr(rule), F.lit(1 << k)).otherwise(F.lit(0)) for k, rule in enumerate(RULES.values())]
    return rows.withColumn("failed", reduce(Column.bitwiseOR, bits).cast("long"))


def passes(policy: str = CURRENT) -> Column:
    """Whether a ledger row fails no rule of the policy."""
    return F.col("failed").bitwiseAND(F.lit(mask(POLICIES[policy])).cast("long")) == 0


def ablations(ledger: DataFrame, policy: str = CURRENT) -> DataFrame:
    """For each rule of the policy: documents that fail it, and those that would be kept without it.

    Documents are first counted by their bits, so at most two to the number of rules rows go further.
    An empty ledger gives a row of zeros for each rule.
    """
    bits = F.col("failed").bitwiseAND(F.lit(mask(POLICIES[policy])).cast("long"))
    counts = ledger.groupBy(bits.alias("bits")).agg(F.count("*").alias("n"))
    rules = F.create_map(*[x for r in POLICIES[policy] for x in (F.lit(r), F.lit(mask([r])).cast("long"))])
    every = ledger.sparkSession.range(1).select(F.lit(0).cast("long").alias("bits"), F.lit(0).cast("long").alias("n"))
    hit = F.col("bits").bitwiseAND(F.col("bit")) != 0
    return (counts.unionAll(every).select("bits", "n", F.explode(rules).alias("rule", "bit")).groupBy("rule")
            .agg(F.sum(F.when(hit, F.col("n")).otherwise(0)).alias("n_failed"),
                 F.sum(F.when(F.col("bits") == F.col("bit"), F.col("n")).otherwise(0)).alias("n_failed_alone")))
