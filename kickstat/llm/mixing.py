"""Mix documents to target weights over a tree of domains, languages and sources.

The token budget flows down the tree by weight. A node that has too few tokens for its share passes
the rest to its siblings, and only what the siblings can't take goes up to its parent's siblings.
Each leaf then takes whole epochs of its documents and a prefix of the next, in a seeded order.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kickstat.sources.tables import read_table

LEVELS = ("domain", "language", "source")
SEED = 17
ORDER_GROUPS = 4096

#: Weight of a node among its siblings, by its path; nodes not named weigh 1.
DOCUMENT_WEIGHTS = {"crawl": 0.3, "curated": 0.7, "crawl/en": 2.0, "curated/en": 2.0}
#: Sources that count as bulk crawl; all others are curated.
CRAWL_SOURCES = ["src0"]
MAX_EPOCHS = 2


def divide(budget: float, room: dict[str, float], weights: dict[str, float]) -> dict[str, float]:
    """Split a budget by weight; what exceeds a member's room goes to the others by weight."""
    given = dict.fromkeys(room, 0.0)
    open_nodes = {name for name in room if room[name] > 0 and weights[name] > 0}
    left = min(budget, sum(room[name] for name in open_nodes))
    while open_nodes and left > 0:
        unit = left / sum(weights[name] for name in open_nodes)
        full = {name for name in open_nodes if unit * weights[name] >= room[name]}
        for name in full or open_nodes:
            given[name] = room[name] if full else unit * weights[name]
            left -= given[name]
        open_nodes = open_nodes - full if full else set()
    return given


def leaf_budgets(tokens: dict[tuple[str, ...], int], weights: dict[str, float], budget: float,
                 max_epochs: int) -> dict[tuple[str, ...], float]:
    """Tokens to take from each leaf, given the tokens that each leaf holds."""
    room: dict[tuple[str, ...], float] = defaultdict(float)
    children: dict[tuple[str, ...], set[str]] = defaultdict(set)
    for path, held in tokens.items():
        for depth in range(len(path) + 1):
            room[path[:depth]] += held * max_epochs
            if depth < len(path):
                children[path[:depth]].add(path[depth])
    budgets = {(): budget}
    for depth in range(len(LEVELS)):
        for path in [p for p in budgets if len(p) == depth]:
            names = sorted(children[path])
            shares = divide(budgets[path], {n: room[(*path, n)] for n in names},
                            {n: weights.get("/".join((*path, n)), 1.0) for n in names})
            budgets |= {(*path, n): share for n, share in shares.items()}
    return {path: budgets[path] for path in tokens}


def mix(docs: DataFrame, domain: Column, language: Column, source: Column,
        weights: dict[str, float], budget_share: float = 1.0, max_epochs: int = MAX_EPOCHS,
        seed: int = SEED, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Choose documents so that the tokens of each node of the tree follow the weights.

    Tokens are words between white space; the budget is budget_share of all of them. Returns
    (document, domain, language, source, n_tokens, epoch): the whole row as a struct, once for each
    epoch that it is chosen in. Null names of nodes count as "none". A leaf stays below its budget by
    less than the next document in its order. Texts that are null or empty have no tokens and are
    kept with their order's place; repeated rows are separate documents. An empty table gives an
    empty result.

    One row for each leaf comes to the driver, as many as there are combinations of source and
    language. No step gathers a leaf in one task.
    """
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    levels = [F.coalesce(c.cast("string"), F.lit("none")).alias(name)
              for name, c in zip(LEVELS, (domain, language, source), strict=True)]
    n_tokens = F.size(F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")).cast("long")
    rows = docs.select(F.struct("*").alias("document"), *levels, n_tokens.alias("n_tokens"),
                       F.col(id_column).alias("id"))
    held = {tuple(row[:3]): row.tokens for row in
            rows.groupBy(*LEVELS).agg(F.sum("n_tokens").alias("tokens")).collect()}
    budgets = leaf_budgets(held, weights, budget_share * sum(held.values()), max_epochs)
    # Rounded first: a budget just below a whole epoch by rounding errors is that epoch.
    plan = [(*leaf, *(divmod(round(budgets[leaf]), tokens) if tokens else (1, 0)))
            for leaf, tokens in held.items()]
    leaves = docs.sparkSession.createDataFrame(
        plan, "domain string, language string, source string, epochs int, rest long")

    # The list of leaves came from the driver, so its size is known to be small.
    order = F.xxhash64("id", F.lit(seed), "epochs")
    rows = rows.join(F.broadcast(leaves), list(LEVELS)).withColumns(
        {"order": order, "group": F.pmod(order, F.lit(ORDER_GROUPS))})
    so_far = Window.partitionBy(*LEVELS).orderBy("group")
    cuts = rows.where("rest > 0").groupBy(*LEVELS, "group", "rest").agg(
        F.sum("n_tokens").alias("tokens")).withColumn(
        "up_to", F.sum("tokens").over(so_far)).where("up_to > rest").groupBy(*LEVELS).agg(
        F.min_by(F.struct("group", (F.col("up_to") - F.col("tokens")).alias("before")), "group")
        .alias("cut"))
    rows = rows.join(F.broadcast(cuts), list(LEVELS), "left")
    chosen = ["document", *LEVELS, "n_tokens"]
    whole_epochs = F.sequence(F.lit(0), F.col("epochs") - 1)
    in_prefix = (F.col("rest") > 0) & (F.col("group") < F.col("cut.group"))
    epochs = F.when(F.col("epochs") > 0, whole_epochs).otherwise(F.array().cast("array<int>"))
    epochs = F.when(in_prefix, F.array_append(epochs, F.col("epochs"))).otherwise(epochs)
    in_cut = Window.partitionBy(*LEVELS).orderBy("order", "id").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    last = rows.where("rest > 0 AND group = cut.group").withColumn(
        "up_to", F.col("cut.before") + F.sum("n_tokens").over(in_cut)).where("up_to <= rest")
    return rows.select(*chosen, F.explode(epochs).alias("epoch")).unionByName(
        last.select(*chosen, F.col("epochs").alias("epoch")))


def document_domain() -> Column:
    """The domain of a document, by its source."""
    return F.when(F.col("source").isin(CRAWL_SOURCES), "crawl").otherwise("curated")


def document_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents chosen for a mixture with as many tokens as the table, once for each epoch."""
    docs = read_table(spark, data_dir, "documents")
    mixed = mix(docs, document_domain(), F.col("lang"), F.col("source"), DOCUMENT_WEIGHTS)
    return mixed.select("document.doc_id", *LEVELS, "n_tokens", "epoch")
