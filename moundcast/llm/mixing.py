"""Mixing sources to target weights by hierarchical budgeting, in DataFrame functions alone.

A budget of tokens flows down a tree of domains, languages and sources. A node can deliver its tokens once per
epoch. What it cannot deliver goes to its siblings, by their weights, and only what all of them together cannot
deliver goes to the siblings of their parent. Each leaf then reads its documents in a new seeded order every
epoch, and stops with the document that fills its budget. The texts are never shuffled.
"""

from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moundcast.llm.tables import PassthroughColumns, named
from moundcast.llm.text import words
from moundcast.operators.joins import null_safe_join
from moundcast.storage.scratch import materialize, materialize_with_cleanup

_LEVELS = ["domain", "lang", "source"]
_LEAF_KEY = ["lang", "source"]


@dataclass(frozen=True)
class Domain:
    """A domain's weight, and those of its sources and languages. Weights count relative to those of siblings."""

    weight: float
    sources: Mapping[str, float]
    languages: Mapping[str, float] = field(default_factory=dict)


@dataclass(frozen=True)
class Recipe:
    """The target of a mix: ``total_tokens``, or else ``corpus_share`` times the tokens of the corpus.

    Sources that no domain names, null included, are pooled as the null source of the null domain. Languages
    that no domain names are pooled as the null language. So the tree is never larger than the recipe allows,
    whatever the corpus holds. A node without a stated weight has ``unlisted_weight``, and weight 0 excludes it.
    """

    domains: Mapping[str, Domain]
    total_tokens: int | None = None
    corpus_share: float = 1.0
    max_epochs: int = 1
    unlisted_weight: float = 1.0
    seed: int = 0

    def __post_init__(self) -> None:
        listed = Counter(
            source for domain in self.domains.values() for source in domain.sources
        )
        if twice := sorted(source for source, count in listed.items() if count > 1):
            raise ValueError(f"A source can belong to only one domain: {twice}")
        amounts = [self.total_tokens or 0, self.corpus_share, self.unlisted_weight]
        for domain in self.domains.values():
            amounts += [
                domain.weight,
                *domain.sources.values(),
                *domain.languages.values(),
            ]
        if min(amounts) < 0 or self.max_epochs < 1:
            raise ValueError(
                "Weights and budgets cannot be negative, and there must be at least one epoch"
            )

    @classmethod
    def from_settings(cls, settings: Mapping) -> "Recipe":
        """The recipe of a JSON object with the fields of this class, whose domains have those of ``Domain``."""
        return cls(
            **{
                **settings,
                "domains": {
                    name: Domain(**own) for name, own in settings["domains"].items()
                },
            }
        )


def _map_lookup(
    key: str, choices: Mapping[str, object], default: object = None
) -> Column:
    if not choices:
        return F.lit(default)
    entries = [F.lit(part) for entry in choices.items() for part in entry]
    return F.coalesce(F.create_map(*entries)[F.col(key)], F.lit(default))


def _sampling_columns(recipe: Recipe, tokens: Column | None) -> dict[str, Column]:
    """A document's leaf, its tokens, and the ticket from which it draws its place in every epoch."""
    sources = [
        source for domain in recipe.domains.values() for source in domain.sources
    ]
    languages = sorted(
        {
            language
            for domain in recipe.domains.values()
            for language in domain.languages
        }
    )
    return {
        "lang": F.when(F.col("lang").isin(languages), F.col("lang")),
        "source": F.when(F.col("source").isin(sources), F.col("source")),
        "n_tokens": (F.size(words("text")) if tokens is None else tokens).cast(
            "bigint"
        ),
        "ticket": F.xxhash64(F.lit(recipe.seed), "doc_id", "text"),
    }


def _epoch_sort_key(epoch: str) -> Column:
    return F.xxhash64("ticket", F.col(epoch).cast("int"))


def _aggregate_leaves(ledger: DataFrame, recipe: Recipe) -> DataFrame:
    """What each leaf holds, and the weights along its path."""
    domains = recipe.domains.items()
    unlisted = float(recipe.unlisted_weight)
    weights = {
        "domain": {name: domain.weight for name, domain in domains},
        "lang": {
            name: _map_lookup("lang", domain.languages, unlisted)
            for name, domain in domains
        },
        "source": {
            name: _map_lookup("source", domain.sources, unlisted)
            for name, domain in domains
        },
    }
    home = _map_lookup(
        "source",
        {source: name for name, domain in domains for source in domain.sources},
    )
    return (
        ledger.groupBy(*_LEAF_KEY)
        .agg(F.count("*").alias("documents"), F.sum("n_tokens").alias("supply"))
        .withColumn("domain", home.cast("string"))
        .withColumns(
            {
                f"{level}_weight": _map_lookup("domain", weights[level], unlisted)
                for level in _LEVELS
            }
        )
    )


def _allocate_budget(nodes: DataFrame, path: Sequence[str]) -> DataFrame:
    """Divide each parent's ``budget`` among its children by ``weight``, giving none more than its ``capacity``."""
    weight = F.col("weight")
    capacity = F.col("capacity")
    budget = F.col("budget")
    dry = F.col("dry")
    siblings = Window.partitionBy(*path[:-1])
    # As the tokens per unit of weight rise, siblings run dry in this order.
    in_turn = siblings.orderBy(capacity / weight, path[-1])
    so_far = in_turn.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    later_weight = F.sum(weight).over(siblings) - F.sum(weight).over(so_far)
    spent_until_dry = F.sum(capacity).over(so_far) + capacity / weight * later_weight
    nodes = nodes.withColumn("dry", spent_until_dry <= budget).withColumns(
        {
            "rest": budget - F.sum(F.when(dry, capacity).otherwise(0)).over(siblings),
            "weight_so_far": F.sum(F.when(dry, 0.0).otherwise(weight)).over(so_far),
        }
    )
    # Rounding the running total, and not each share, loses no token.
    reached = F.round(
        F.col("rest")
        * F.try_divide("weight_so_far", F.max("weight_so_far").over(siblings))
    )
    nodes = nodes.withColumn("reached", reached.cast("bigint"))
    share = F.col("reached") - F.lag("reached", 1, 0).over(in_turn)
    return nodes.select(
        *path, F.when(dry, capacity).otherwise(F.least(share, capacity)).alias("budget")
    )


def _with_budgets(leaves: DataFrame, recipe: Recipe) -> DataFrame:
    total = recipe.total_tokens
    if total is None:
        total = round(
            recipe.corpus_share * (leaves.agg(F.sum("supply")).first()[0] or 0)
        )
    wanted = leaves.filter(F.least(*[f"{level}_weight" for level in _LEVELS]) > 0)
    capacity = (F.sum("supply") * recipe.max_epochs).alias("capacity")
    budgets = None
    for depth, level in enumerate(_LEVELS):
        path = _LEVELS[: depth + 1]
        nodes = wanted.groupBy(*path).agg(
            F.max(f"{level}_weight").alias("weight"), capacity
        )
        if budgets is None:
            budgets = _allocate_budget(
                nodes.withColumn("budget", F.lit(total).cast("bigint")), path
            )
        else:
            budgets = _allocate_budget(
                null_safe_join(nodes, F.broadcast(budgets), path[:-1]), path
            )
    return null_safe_join(leaves, F.broadcast(budgets), _LEVELS).fillna(0, ["budget"])


def _find_budget_cutoff(rows: DataFrame, step: str) -> DataFrame:
    """For each leaf, the ``step`` at which its tokens reach ``wanted``, and how many are still wanted there."""
    sums = rows.groupBy(*_LEAF_KEY, "wanted", step).agg(
        F.sum("n_tokens").alias("n_tokens")
    )
    before = F.sum("n_tokens").over(
        Window.partitionBy(*_LEAF_KEY).orderBy(step)
    ) - F.col("n_tokens")
    open_amounts = sums.withColumn("wanted", F.col("wanted") - before)
    return open_amounts.filter(F.col("wanted").between(1, F.col("n_tokens"))).drop(
        "n_tokens"
    )


def _find_partial_epoch_cutoffs(ledger: DataFrame, leaves: DataFrame) -> DataFrame:
    """The place of the last document that each leaf takes from its unfinished epoch.

    Places are spread evenly, so a leaf of n documents is cut into about √n buckets of as many documents.
    Only the buckets' totals, and then the documents of the one bucket in which the budget ends, are sorted.
    """
    unfinished = leaves.withColumn("wanted", F.col("budget") % F.col("supply")).filter(
        "wanted > 0"
    )
    ignored_bits = (63 - F.floor(F.log2("documents") / 2)).cast("int")
    placed = null_safe_join(
        ledger, F.broadcast(unfinished), _LEAF_KEY, "inner"
    ).withColumn("place", _epoch_sort_key("full_epochs"))
    placed = placed.withColumn(
        "bucket", F.call_function("shiftright", F.col("place"), ignored_bits)
    )
    last_bucket = null_safe_join(
        placed.drop("wanted"),
        F.broadcast(_find_budget_cutoff(placed, "bucket")),
        [*_LEAF_KEY, "bucket"],
        "inner",
    )
    return _find_budget_cutoff(last_bucket, "place").select(
        *_LEAF_KEY, F.col("place").alias("last_place")
    )


def plan_mix(
    docs: DataFrame, recipe: Recipe, tokens: Column | None = None
) -> DataFrame:
    """One row per leaf: its ``documents``, their ``supply`` of tokens and its ``budget``.

    The budget is met by ``full_epochs`` and the documents up to ``last_place`` of the next epoch.
    """

    def steps() -> DataFrame:
        ledger = materialize(
            docs.select(*named(**_sampling_columns(recipe, tokens)))
        ).filter("n_tokens > 0")
        leaves = _with_budgets(materialize(_aggregate_leaves(ledger, recipe)), recipe)
        full_epochs = F.expr("budget div supply").alias("full_epochs")
        leaves = materialize(
            leaves.select(*_LEVELS, "documents", "supply", "budget", full_epochs)
        )
        return null_safe_join(
            leaves, F.broadcast(_find_partial_epoch_cutoffs(ledger, leaves)), _LEAF_KEY
        )

    return materialize_with_cleanup(docs.sparkSession, steps)


def mix_documents(
    docs: DataFrame, recipe: Recipe, tokens: Column | None = None
) -> DataFrame:
    """Each document once for every epoch that takes it, with ``domain``, ``n_tokens``, ``epoch`` and ``place``.

    ``docs`` needs ``lang`` and ``source``. ``tokens`` gives a document's size, by default in words. A leaf reads
    in the order of ``epoch`` and ``place``, and exceeds its budget by less than its last document, however long.
    If the whole corpus cannot meet the budget, all of it is taken ``max_epochs`` times.

    Documents without tokens, such as null and empty texts, are never taken. Repeated rows each count as supply;
    they tie in ``place`` and are taken or left together. A null id is an id like any other.
    """
    carried = PassthroughColumns(docs)
    plan = plan_mix(docs, recipe, tokens).filter("budget > 0")
    rows = null_safe_join(
        carried.beside(**_sampling_columns(recipe, tokens)),
        F.broadcast(plan),
        _LEAF_KEY,
        "inner",
    )
    epochs = F.col("full_epochs") + F.when(
        _epoch_sort_key("full_epochs") <= F.col("last_place"), 1
    ).otherwise(0)
    taken_in = F.when(
        (epochs > 0) & (F.col("n_tokens") > 0),
        F.sequence(F.lit(0), epochs.cast("int") - 1),
    )
    rows = rows.withColumn("epoch", F.explode(taken_in))
    return carried.restore(
        rows, "domain", "n_tokens", "epoch", place=_epoch_sort_key("epoch")
    )
