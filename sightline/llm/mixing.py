"""Mix documents to target shares of source, language and topic by iterative proportional fitting.

Documents are first counted into cells, one for each combination of the three.  The cells' tokens are then
scaled to one margin after the other until all of them fit, and each document is drawn with its cell's
ratio of wanted to available tokens.  Documents are never moved: only cells are summed and joined.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sightline.llm.frames import settle, without

#: Kinds of text by what they hold, the first that fits; other text is prose.
TOPICS = {
    "legal": r"(?i)licen[sc]ed? under|copyright|all rights reserved",
    "contact": r"[\w.]@[\w.]+\.\w",
    "table": r" \| \S+ \| ",
}

MARGINS = ["source", "lang", "topic"]
RESULTS = ["topic", "n_tokens", "weight", "probability", "kept"]


def topic_of(text: Column) -> Column:
    """Kind of text by the patterns of :data:`TOPICS`."""
    kind = F.lit("prose")
    for name, pattern in reversed(TOPICS.items()):
        kind = F.when(text.rlike(pattern), name).otherwise(kind)
    return F.when(text.isNull(), "none").otherwise(kind)


def count_tokens(text: Column) -> Column:
    """Words between blanks and line feeds, without splitting the text: a close stand-in for model tokens."""
    line = F.trim(F.replace(F.coalesce(text, F.lit("")), F.lit("\n"), F.lit(" ")))
    return F.when(line == "", 0).otherwise(F.length(line) - F.length(F.replace(line, F.lit(" "), F.lit(""))) + 1).cast("long")


def tempered_targets(cells: DataFrame, margin: str, power: float, keep: float = 1.0) -> DataFrame:
    """Target share of each level of a margin: its share of tokens to the given power, scaled to sum to one.

    No level is asked for more than it has when ``keep`` of all tokens are drawn; what it can't give is spread
    over the others in proportion.
    """
    levels = cells.groupBy(margin).agg(F.sum("tokens").alias("has"))
    total = levels.agg(F.sum("has").alias("total"))
    levels = levels.where("has > 0").join(F.broadcast(total)).select(
        margin, (F.col("has") / F.col("total") / F.lit(float(keep))).alias("most"), F.pow(F.col("has") / F.col("total"), F.lit(float(power))).alias("raw"))
    # Levels run out in order of how little they have for what they are asked.
    order = Window.orderBy(F.col("most") / F.col("raw"), margin)
    scale = (1 - F.coalesce(F.sum("most").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))) / F.sum("raw").over(order.rowsBetween(0, Window.unboundedFollowing))
    tried = levels.withColumn("scale", scale)
    fits = tried.where(F.col("scale") * F.col("raw") <= F.col("most") * (1 + 1e-9)).agg(F.max("scale").alias("fit"))
    return levels.join(F.broadcast(fits)).select(margin, F.least(F.col("most"), F.coalesce(F.col("fit") * F.col("raw"), F.col("most"))).alias("share"))


def rake(cells: DataFrame, targets: dict[str, DataFrame], keep: float, rounds: int = 30, tolerance: float = 1e-3) -> DataFrame:
    """Add ``wanted`` tokens to each cell so that every margin meets its target share of ``keep`` x all tokens.

    ``cells`` has one row for each combination of the margins, without nulls, and ``tokens``.  A level missing
    from its target table is wanted at zero.  No cell can give more than it has; what it lacks is asked of the
    others in the next round.  Stops when a round moves no more than ``tolerance`` of all tokens.
    """
    total = cells.agg(F.sum("tokens")).first()[0] or 0
    for name, target in targets.items():
        cells = cells.join(target.select(name, F.col("share").alias(f"_{name}")), name, "left").fillna(0.0, [f"_{name}"])
    cells = settle(cells.withColumn("wanted", F.col("tokens") * F.lit(float(keep))), "mixing")
    if not total:
        return cells.select(*targets, "tokens", "wanted")
    for _ in range(rounds):
        cells = cells.withColumn("_before", F.col("wanted"))
        for name in targets:
            sums = cells.groupBy(name).agg(F.sum("wanted").alias("_sum"))
            scaled = F.col("wanted") * F.col(f"_{name}") * F.lit(float(keep * total)) / F.col("_sum")
            cells = cells.join(sums, name).withColumn("wanted", F.when(F.col("_sum") > 0, F.least(scaled, F.col("tokens").cast("double"))).otherwise(0.0)).drop("_sum")
        cells = settle(cells, "mixing")
        moved = cells.agg(F.sum(F.abs(F.col("wanted") - F.col("_before")))).first()[0]
        cells = cells.drop("_before")
        if moved <= tolerance * total:
            break
    return cells.select(*targets, "tokens", "wanted")


def mix(docs: DataFrame, keep: float = 0.5, power: float = 0.7, seed: int = 11, text_col: str = "text",
        targets: dict[str, DataFrame] | None = None, topic: Column | None = None) -> DataFrame:
    """Add each document's sampling ``probability``, ``weight`` and whether it is ``kept``.

    By default larger sources, languages and topics are damped: a share of tokens s becomes s to ``power``,
    rescaled.  ``targets`` can give tables (level, ``share``) for some or all of them instead, and ``topic`` an expression for the
    documents' own topics instead of :func:`topic_of`.  ``keep`` is the wanted part of all
    tokens and ``weight`` is the probability over ``keep``.  The draw depends on ``doc_id`` and ``seed`` alone,
    so repeated rows fare alike and a repeated run keeps the same documents.  A null source or language
    is a level of its own; documents without words are never drawn.
    """
    margins = MARGINS
    text = F.col(f"`{text_col}`")
    docs = without(docs, RESULTS).select("*", (topic_of(text) if topic is None else topic.cast("string")).alias("topic"), count_tokens(text).alias("n_tokens"))
    level = {m: F.coalesce(F.col(m).cast("string"), F.lit("\0")) for m in margins}
    cells = settle(docs.where("n_tokens > 0").groupBy(*[c.alias(m) for m, c in level.items()]).agg(F.sum("n_tokens").alias("tokens")), "mixing")
    given = {m: t.select(F.coalesce(F.col(m).cast("string"), F.lit("\0")).alias(m), "share") for m, t in (targets or {}).items()}
    raked = rake(cells, {m: given.get(m, tempered_targets(cells, m, power, keep)) for m in margins}, keep)
    rates = settle(raked.select(*[F.col(m).alias(f"_{m}") for m in margins], (F.col("wanted") / F.col("tokens")).alias("_rate")), "mixing")
    draw = F.pmod(F.xxhash64(F.col("doc_id"), F.lit(seed)), F.lit(1 << 52)) / F.lit(float(1 << 52))
    same = [F.col(f"_{m}") == c for m, c in level.items()]
    out = docs.join(rates, same, "left")
    chance = F.when(F.col("n_tokens") > 0, F.coalesce(F.col("_rate"), F.lit(0.0))).otherwise(0.0)
    return out.select(*docs.columns, (chance / keep).alias("weight"), chance.alias("probability"), (draw < chance).alias("kept"))


def mixture_shares(mixed: DataFrame, targets: dict[str, DataFrame] | None = None) -> DataFrame:
    """What became of each level of each margin: its share of all tokens, of those expected and of those drawn.

    ``mixed`` comes from :func:`mix`.  With ``targets``, ``target`` stands beside them, so that levels which the
    documents can't fill are seen.  Columns: ``margin``, ``level``, ``n_tokens``, ``available``, ``expected``,
    ``drawn``, ``target``; shares are null where nothing is available or drawn.
    """
    tokens = F.col("n_tokens")
    cells = mixed.groupBy(*MARGINS).agg(F.sum("n_tokens").alias("n_tokens"), F.sum(tokens * F.col("probability")).alias("hoped"), F.sum(F.when(F.col("kept"), tokens).otherwise(0)).alias("got"))
    each = cells.select(F.explode(F.array(*[F.struct(F.lit(m).alias("margin"), F.col(m).cast("string").alias("level")) for m in MARGINS])).alias("at"), "n_tokens", "hoped", "got")
    levels = each.groupBy("at").agg(*[F.sum(c).alias(c) for c in ("n_tokens", "hoped", "got")])
    whole = Window.partitionBy("at.margin")
    part = lambda c: F.try_divide(F.col(c), F.sum(c).over(whole)).cast("double")
    shares = levels.select("at.margin", "at.level", "n_tokens", part("n_tokens").alias("available"), part("hoped").alias("expected"), part("got").alias("drawn"))
    if not targets:
        return shares.withColumn("target", F.lit(None).cast("double"))
    wanted = reduce(DataFrame.unionAll, [t.select(F.lit(m).alias("_margin"), F.col(m).cast("string").alias("_level"), F.col("share").cast("double").alias("target")) for m, t in targets.items()])
    return shares.join(wanted, (F.col("margin") == F.col("_margin")) & F.col("level").eqNullSafe(F.col("_level")), "left").drop("_margin", "_level")
