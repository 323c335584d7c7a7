"""Mix sources to target weights by sampling blocks.

The words of each source are concatenated and packed into fixed-length blocks. Each output shard samples its
per-source block counts from a multinomial distribution. A source's n-th slot overall is mapped through that
source's pseudorandom permutation to a block index, which serves as the join key. Only positions are shuffled until
the final join, and no source has to fit in a single task, regardless of its size.

Words are delimited by ASCII whitespace. Null texts have no words and are never sampled, a null source is treated as
its own source, and duplicate rows count as separate documents. Results depend only on the rows and the seed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import cycle

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    inline,
    isnull,
    lag,
    lead,
    lit,
    md5,
    pmod,
    regexp_count,
    regexp_extract_all,
    rtrim,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from casewatch.llm.arrays import concat_ranges, splitmix64
from casewatch.llm.corpus import row_digest, row_struct, sanitize_text
from casewatch.llm.tasks import Batches, map_slices, share
from casewatch.sources.scratch import materialize_lookup, materialize

# Weights are configuration, so the source list is collected to the driver. Exceeding this limit raises an error.
MAX_SOURCES = 100_000

# Number of hash buckets for each source's documents. Word offsets are computed independently within each bucket.
NUM_BUCKETS = 1 << 12

# Number of shards that sample from a shared quota. Together they match the targets exactly.
SHARDS_PER_QUOTA = 16

WeightFn = Callable[[Sequence[str | None]], Sequence[float]]


def cyclic_weights(*weights: float) -> WeightFn:
    """Return a weight function that assigns `weights` to the sources round-robin."""
    return lambda sources: [weight for weight, _ in zip(cycle(weights), sources)]


def weights_by_name(weights: dict[str | None, float], default: float = 0.0) -> WeightFn:
    return lambda sources: [weights.get(source, default) for source in sources]


@dataclass(frozen=True)
class MixConfig:
    """`weigh` receives the sources in code point order, null last. The total budget is `volume` times the corpus word
    count. Each source is capped at `max_epochs` passes, and any shortfall is redistributed to the other sources.
    """

    weigh: WeightFn
    volume: float = 1.0
    max_epochs: float = 1.0
    block_words: int = 1024
    shard_blocks: int = 4096
    seed: int = 0


class Mixture:
    """A mixture sampled from `docs`, which must have `doc_id`, `text` and `source` and may have other columns."""

    def __init__(self, docs: DataFrame, config: MixConfig):
        self._docs, self._recipe = docs, config
        word_count = regexp_count(sanitize_text(), lit(r"\S+")).cast("long")
        doc_sizes = materialize(
            docs.select("doc_id", "source", word_count.alias("size"), _row_key())
        )
        sources = (
            doc_sizes.groupBy("source")
            .agg(F.sum("size"))
            .limit(MAX_SOURCES + 1)
            .collect()
        )
        if len(sources) > MAX_SOURCES:
            raise ValueError(
                f"more than {MAX_SOURCES} sources; group them before mixing"
            )
        sources.sort(key=lambda row: (row[0] is None, row[0]))

        names = [row[0] for row in sources]
        sizes = np.array([row[1] for row in sources], np.int64)
        weights = np.array(config.weigh(names), float)
        targets = allocate_capped_shares(
            weights, config.max_epochs * sizes, config.volume * sizes.sum()
        )
        sources_df = docs.sparkSession.createDataFrame(
            list(zip(range(len(names)), names, sizes.tolist(), targets.tolist())),
            "source_no bigint, name string, source_size bigint, target double",
        )
        self._layout = materialize(
            _with_word_offsets(
                doc_sizes, broadcast(materialize(sources_df)), config.seed
            )
        )
        self._slots = _sample_slots(
            docs, config, sizes, np.rint(targets).astype(np.int64)
        )

    def spans(self) -> DataFrame:
        """Return one row per document span: `n_words` words of document `doc_id` from `source`, starting at
        `first_word` and sampled in `epoch`. The span sits at `block_offset` in the block at `position` of `shard`.
        """
        columns = "shard position block_offset source doc_id epoch first_word n_words"
        return self._spans().select(*columns.split())

    def usage(self) -> DataFrame:
        """Return each input row's `doc_id`, `size`, `source_size`, source `target` and sampled word count (`taken`)."""
        sampled_counts = (
            self._spans()
            .groupBy("source_no", "start", "size")
            .agg(F.sum("n_words").alias("taken"))
        )
        return self._layout.join(
            materialize(sampled_counts), ["source_no", "start", "size"], "left"
        ).selectExpr(
            "doc_id",
            "size",
            "source_size",
            "target",
            "coalesce(taken, 0) AS taken",
            "source",
        )

    def documents(self) -> DataFrame:
        """Return the mixture with the columns of `docs`, one row per sampled document and epoch.

        If only some blocks of a document are sampled, its text contains just those passages, one per line.
        """
        samples = self._spans().groupBy("row_key", "repeated", "start", "size", "epoch")
        samples = samples.agg(
            F.sum("n_words").alias("taken"),
            sort_array(collect_list(struct("first_word", "n_words"))).alias("passages"),
        )
        words = when(col("taken") < col("size"), _split_words())
        rows = self._with_rows(samples).select(
            "row", "passages", explode(array(words)).alias("words")
        )
        passages = array_join(
            transform(
                "passages", lambda span: _extract_passage(span.first_word, span.n_words)
            ),
            "\n",
        )
        text = when(isnull("words"), col("row.text")).otherwise(passages)
        return rows.select(col("row").withField("text", text).alias("row")).select(
            "row.*"
        )

    def blocks(self) -> DataFrame:
        """Return the packed blocks: `shard`, `position`, `source`, `n_words` and `text` (one passage per line)."""
        span = struct("shard", "position", "block_offset", "first_word", "n_words")
        samples = (
            self._spans()
            .groupBy("row_key", "repeated", "start")
            .agg(collect_list(span).alias("spans"))
        )
        rows = self._with_rows(samples).select(
            "row.source", "spans", explode(array(_split_words())).alias("words")
        )
        passages = transform(
            "spans",
            lambda span: span.withField(
                "passage", _extract_passage(span.first_word, span.n_words)
            ),
        )
        sorted_passages = sort_array(
            collect_list(struct("block_offset", "passage"))
        ).getField("passage")
        return (
            rows.select("source", inline(passages))
            .groupBy("shard", "position", "source")
            .agg(
                F.sum("n_words").alias("n_words"),
                array_join(sorted_passages, "\n").alias("text"),
            )
        )

    def _spans(self) -> DataFrame:
        block_words = self._recipe.block_words
        doc_blocks = self._layout.where("size > 0").selectExpr(
            "*",
            f"explode(sequence(start DIV {block_words}, (start + size - 1) DIV {block_words})) AS block",
        )
        return (
            doc_blocks.join(self._slots, ["source_no", "block"])
            .selectExpr("*", f"greatest(start, block * {block_words}) AS first")
            .selectExpr(
                "*",
                f"first - block * {block_words} AS block_offset",
                "int(first - start) AS first_word",
                f"int(least(start + size, block * {block_words} + block_size) - first) AS n_words",
            )
            .where("n_words > 0")
        )

    def _with_rows(self, samples: DataFrame) -> DataFrame:
        """Join the input `row` onto `samples`. Duplicate input rows are deduplicated first to avoid join fan-out."""
        rows = self._docs.select(row_struct(), _row_key())
        samples = materialize_lookup(samples)
        unique_matches = rows.join(samples.where("NOT repeated"), "row_key")
        duplicates = samples.where("repeated")
        if duplicates.isEmpty():
            return unique_matches
        duplicate_rows = rows.join(
            materialize_lookup(duplicates.select("row_key").distinct()),
            "row_key",
            "left_semi",
        )
        return unique_matches.union(
            duplicate_rows.dropDuplicates(["row_key"]).join(duplicates, "row_key")
        )


def allocate_capped_shares(
    weights: np.ndarray, caps: np.ndarray, total: float
) -> np.ndarray:
    """Allocate `total` in proportion to `weights`, redistributing the excess until no share exceeds its cap."""
    if (weights < 0).any():
        raise ValueError("weights must not be negative")
    capped = np.zeros(len(weights), bool)
    while True:
        per_weight = (total - caps[capped].sum()) / (weights[~capped].sum() or 1)
        shares = np.where(capped, caps, per_weight * weights)
        if not (shares > caps).any():
            return shares
        capped |= shares > caps


def permute(indices: np.ndarray, sizes: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Map each index through the pseudorandom permutation of range(size) determined by its key.

    Uses a four-round Feistel network over the next power of four, with cycle walking for out-of-range values.
    """
    half_bits = ((np.frexp(sizes)[1] + 1) // 2).astype(np.uint64)
    values = indices.astype(np.uint64)
    pending = np.arange(len(indices))
    while len(pending):
        shift = half_bits[pending]
        mask = (np.uint64(1) << shift) - np.uint64(1)
        left = values[pending] >> shift
        right = values[pending] & mask
        key = keys[pending]
        for _ in range(4):
            key = splitmix64(key + np.uint64(1))
            left, right = right, left ^ (splitmix64(right ^ key) & mask)
        values[pending] = left << shift | right
        pending = pending[values[pending] >= sizes[pending]]
    return values.astype(np.int64)


def sample_counts(
    rng: np.random.Generator, n_slots: int, quota: np.ndarray
) -> np.ndarray:
    """Sample multinomial counts in proportion to `quota`, resampling any slots that exceed a source's quota."""
    counts = np.zeros_like(quota)
    while missing := n_slots - counts.sum():
        remaining = quota - counts
        counts += np.minimum(
            rng.multinomial(missing, remaining / remaining.sum()), remaining
        )
    return counts


def _row_key() -> Column:
    return row_digest(struct("*").withField("text", md5("text"))).alias("row_key")


def _split_words() -> Column:
    """Split a row's text into words, keeping each word's trailing whitespace."""
    return regexp_extract_all("row.text", lit(r"\S+\s*"), 0)


def _extract_passage(first_word: Column, n_words: Column) -> Column:
    return rtrim(
        array_join(F.slice("words", first_word + 1, n_words), ""), lit(" \t\n\v\f\r")
    )


def _with_word_offsets(
    doc_sizes: DataFrame, sources: DataFrame, seed: int
) -> DataFrame:
    """Add `start`, each document's word offset within its source, with documents ordered by hash."""
    bucket = pmod(xxhash64("row_key", lit(seed)), lit(NUM_BUCKETS))
    rows = (
        doc_sizes.join(sources, expr("source <=> name"))
        .drop("name")
        .withColumn("lane", bucket)
    )

    def count_preceding_words(window: Window) -> Column:
        return F.sum("size").over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ) - col("size")

    buckets = rows.groupBy("source_no", "lane").agg(F.sum("size").alias("size"))
    buckets = buckets.withColumn(
        "lane_start",
        count_preceding_words(Window.partitionBy("source_no").orderBy("lane")),
    ).drop("size")
    bucket_window = Window.partitionBy("source_no", "lane").orderBy("row_key")
    adjacent_keys = lag("row_key").over(bucket_window), lead("row_key").over(
        bucket_window
    )
    is_duplicate = coalesce(col("row_key").isin(*adjacent_keys), lit(False))
    return (
        rows.join(materialize_lookup(buckets), ["source_no", "lane"])
        .withColumns(
            {
                "start": col("lane_start") + count_preceding_words(bucket_window),
                "repeated": is_duplicate,
            }
        )
        .drop("lane", "lane_start")
    )


def _sample_slots(
    docs: DataFrame, config: MixConfig, sizes: np.ndarray, targets: np.ndarray
) -> DataFrame:
    """Return one row per `shard` and `position`, with the `source_no`, `block` and `epoch` assigned to that slot."""
    plan = _SlotPlan(config, sizes, targets)
    broadcast_plan = share(docs, plan)

    def sample_partition(batches: Batches) -> Iterator[dict[str, object]]:
        for batch in batches:
            for quota_id in batch["quota"].to_pylist():
                yield from broadcast_plan.value.shards(quota_id)

    spark = docs.sparkSession
    n_partitions = max(
        1, min(plan.quotas, int(spark.conf.get("spark.sql.shuffle.partitions")))
    )
    quotas = spark.range(0, plan.quotas, 1, n_partitions).selectExpr("id AS quota")
    schema = "shard bigint, position bigint, source_no bigint, block bigint, epoch bigint, block_size bigint"
    return map_slices(quotas, sample_partition, schema)


class _SlotPlan:
    """Converts target word counts into slots. The shards of each quota can be sampled independently of other quotas."""

    def __init__(self, config: MixConfig, sizes: np.ndarray, targets: np.ndarray):
        self.length = config.block_words
        self.seed = config.seed
        self.sizes = sizes
        self.targets = targets
        self.blocks = -(-sizes // config.block_words)
        epochs, remainder = np.divmod(targets, np.maximum(sizes, 1))
        self.slots = epochs * self.blocks - (-remainder // config.block_words)
        n_shards = -(-int(self.slots.sum()) // config.shard_blocks)
        self.quotas = -(-n_shards // SHARDS_PER_QUOTA)
        self.shards_each = -(-n_shards // max(self.quotas, 1))

    def shards(self, quota_id: int) -> Iterator[dict[str, np.ndarray]]:
        rng = np.random.default_rng([self.seed, quota_id])
        offsets = self.slots * quota_id // self.quotas
        ends = self.slots * (quota_id + 1) // self.quotas
        for i in range(self.shards_each):
            counts = sample_counts(
                rng, (ends - offsets).sum() // (self.shards_each - i), ends - offsets
            )
            sources = np.repeat(np.arange(len(counts)), counts)
            shard = quota_id * self.shards_each + i
            placement = {
                "shard": np.full_like(sources, shard),
                "position": rng.permutation(len(sources)),
            }
            yield placement | self._fill(sources, concat_ranges(offsets, counts))
            offsets = offsets + counts

    def _fill(self, sources: np.ndarray, slots: np.ndarray) -> dict[str, np.ndarray]:
        """Map slots to blocks, reshuffled per epoch with the partial block last. Trim the final slot to the target."""
        block_words = self.length
        sizes = self.sizes[sources]
        epoch, index = np.divmod(slots, self.blocks[sources])
        keys = splitmix64(
            splitmix64(sources.astype(np.uint64)) + np.uint64(self.seed)
        ) ^ epoch.astype(np.uint64)
        is_full = index < sizes // block_words
        block = index.copy()
        block[is_full] = permute(
            index[is_full], sizes[is_full] // block_words, keys[is_full]
        )
        remaining = self.targets[sources] - epoch * sizes - index * block_words
        return {
            "source_no": sources,
            "block": block,
            "epoch": epoch,
            "block_size": np.minimum(remaining, block_words),
        }
