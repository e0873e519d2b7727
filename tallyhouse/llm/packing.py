"""Pack documents into training sequences of several allowed lengths using best-fit decreasing.

Pieces are processed longest first, and each goes into the open sequence, of any length, where it
leaves the least free space. If it fits in none, a new sequence is opened using the length with the
lowest cost per token. Finally, each sequence is shrunk to the cheapest length that fits its
contents. Only documents longer than the maximum length are split, and no tokens are dropped.

Only lengths are shuffled. They are hash-partitioned into groups of bounded size, each a random
sample of the corpus, and the groups are packed independently.
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_repeat,
    col,
    collect_list,
    concat,
    count,
    explode,
    flatten,
    forall,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    raise_error,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tallyhouse.llm.frames import column
from tallyhouse.sources.scratch import materialize

SEQUENCE_LENGTHS = (512, 1024, 2048, 4096, 8192)
PIECES_PER_GROUP = 20_000


def training_costs(
    lengths: Iterable[int] = SEQUENCE_LENGTHS,
    overhead: float = 64,
    attention_span: float = 65_536,
) -> dict[int, float]:
    """Return the cost of each length: a fixed overhead, one unit per token and a quadratic term.

    `attention_span` is the length at which attention costs as much as the rest of the model.
    """
    return {
        length: overhead + length + length**2 / attention_span for length in lengths
    }


def best_fit(
    sizes: Sequence[int], costs: Mapping[int, float]
) -> tuple[list[int], list[int], list[int]]:
    """Pack items in the given order. Return each item's bin and offset, and each bin's capacity."""
    bins, offsets, loads = [], [], []
    open_bins: list[tuple[int, int]] = []
    by_cost = sorted(sorted(costs), key=costs.get)
    by_cost_per_token = sorted(by_cost, key=lambda length: costs[length] / length)
    for size in sizes:
        best_index = bisect_left(open_bins, (size, 0))
        if best_index < len(open_bins):
            free_space, bin_id = open_bins.pop(best_index)
        else:
            free_space = _smallest_fitting_length(size, by_cost_per_token)
            bin_id = len(loads)
            loads.append(0)
        bins.append(bin_id)
        offsets.append(loads[bin_id])
        loads[bin_id] += size
        if free_space > size:
            insort(open_bins, (free_space - size, bin_id))
    return bins, offsets, [_smallest_fitting_length(load, by_cost) for load in loads]


def _smallest_fitting_length(size: int, lengths: Sequence[int]) -> int:
    return next(length for length in lengths if length >= size)


def pack(
    docs: DataFrame,
    costs: Mapping[int, float] | None = None,
    id_col: str = "doc_id",
    length_col: str = "n_tokens",
    pieces_per_group: int = PIECES_PER_GROUP,
) -> DataFrame:
    """Build a packing plan. `costs` maps each allowed length to its cost per sequence.

    Returns one row per piece: the id, `token_start` and `n_tokens` within the document, and its
    `sequence_id`, `sequence_offset` and `sequence_length`. Sequence ids are unique but not
    consecutive.

    A document whose length is null or not positive gets one row with no tokens and no sequence.
    Pieces of equal length are placed in id order. Rows with null or duplicate ids are packed
    normally. Other columns are ignored, and empty input produces empty output. The plan does not
    depend on how the input is partitioned.
    """
    costs = dict(training_costs() if costs is None else costs)
    if not costs or min(costs) < 1 or min(costs.values()) <= 0 or pieces_per_group < 1:
        raise ValueError(
            "Lengths, their costs and the size of a group must be positive"
        )
    pieces = materialize(
        _split_into_pieces(docs, id_col, length_col, max(costs)), "pieces"
    )
    num_pieces = pieces.agg(F.sum("copies")).first()[0] or 1
    group_id = pmod(
        xxhash64("id", "token_start", "n_tokens", "copy"),
        lit(math.ceil(num_pieces / pieces_per_group)),
    )
    with_groups = pieces.withColumn("copy", explode(sequence(lit(1), "copies"))).select(
        "id", "token_start", "n_tokens", group_id.alias("group")
    )

    def pack_group(table: pa.Table) -> pa.Table:
        sort_keys = [
            ("n_tokens", "descending"),
            ("id", "ascending"),
            ("token_start", "ascending"),
        ]
        table = table.sort_by(sort_keys)
        bins, offsets, capacities = best_fit(table["n_tokens"].to_pylist(), costs)
        first_id = table["group"][0].as_py() << 32
        return (
            table.drop_columns("group")
            .append_column(
                "sequence_id", pa.array([first_id + bin_id for bin_id in bins])
            )
            .append_column("sequence_offset", pa.array(offsets))
            .append_column(
                "sequence_length", pa.array([capacities[bin_id] for bin_id in bins])
            )
        )

    schema = (
        f"id {dict(with_groups.dtypes)['id']}, token_start long, n_tokens long, "
        "sequence_id long, sequence_offset long, sequence_length long"
    )
    packed = (
        with_groups.where("n_tokens > 0")
        .groupBy("group")
        .applyInArrow(pack_group, schema)
    )
    empty_docs = with_groups.where("n_tokens = 0").drop("group")
    return packed.unionByName(empty_docs, allowMissingColumns=True).withColumnRenamed(
        "id", id_col
    )


def _split_into_pieces(
    docs: DataFrame, id_col: str, length_col: str, max_length: int
) -> DataFrame:
    """Return distinct pieces with a `copies` count, used to spread duplicates across groups."""
    length = greatest(column(length_col).cast("long"), lit(0))
    doc_lengths = docs.select(column(id_col).alias("id"), length.alias("length"))
    starts = sequence(lit(0), greatest(col("length") - 1, lit(0)), lit(max_length))
    size = least(col("length") - col("token_start"), lit(max_length))
    pieces = doc_lengths.withColumn("token_start", explode(starts)).withColumn(
        "n_tokens", size
    )
    return pieces.groupBy("id", "token_start", "n_tokens").agg(
        count("*").alias("copies")
    )


def pack_tokens(
    docs: DataFrame,
    pad_id: int,
    costs: Mapping[int, float] | None = None,
    id_col: str = "doc_id",
    ids_col: str = "ids",
) -> DataFrame:
    """Plan and fill sequences in one call, returning the same schema as `fill_sequences`.

    Rows are first materialized with a surrogate key, so every token is packed exactly once, even
    for duplicate rows and null or duplicate ids. Null or empty token arrays are skipped. Other
    columns are ignored, and empty input produces empty output.
    """
    keyed_docs = docs.select(
        monotonically_increasing_id(), column(id_col), column(ids_col)
    )
    tokens = materialize(keyed_docs.toDF("key", "id", "ids"), "token-ids")
    plan = pack(
        tokens.select("key", F.size("ids").alias("n_tokens")), costs, id_col="key"
    )
    return _assemble_sequences(tokens, plan, pad_id, id_col)


def fill_sequences(
    docs: DataFrame,
    plan: DataFrame,
    pad_id: int,
    id_col: str = "doc_id",
    ids_col: str = "ids",
) -> DataFrame:
    """Apply a packing plan, returning each `sequence_id` with its padded `input_ids` and `pieces`.

    `docs` holds the token arrays whose lengths were packed. They are joined on document id, and
    the job fails if an id is null, duplicated or missing. `pack_tokens` accepts arbitrary ids.
    """
    tokens = docs.select(column(id_col), column(id_col), column(ids_col)).toDF(
        "key", "id", "ids"
    )
    return _assemble_sequences(
        tokens, plan.withColumnRenamed(id_col, "key"), pad_id, id_col
    )


def _assemble_sequences(
    tokens: DataFrame, plan: DataFrame, pad_id: int, id_col: str
) -> DataFrame:
    piece = struct(
        "sequence_offset", col("id").alias(id_col), "token_start", "n_tokens"
    )
    token_ids = F.slice(
        "ids", (col("token_start") + 1).cast("int"), col("n_tokens").cast("int")
    )
    parts = sort_array(
        collect_list(struct(piece.alias("piece"), token_ids.alias("ids")))
    )
    sequences = (
        plan.where(col("sequence_id").isNotNull())
        .join(tokens, "key", "left")
        .groupBy("sequence_id", "sequence_length")
        .agg(parts.alias("parts"))
    )
    content = flatten("parts.ids")
    padding = array_repeat(
        lit(pad_id), col("sequence_length").cast("int") - F.size(content)
    )
    is_complete = forall(
        "parts", lambda part: F.size(part.ids).eqNullSafe(part.piece.n_tokens)
    )
    no_duplicates = F.size(array_distinct("parts.piece.sequence_offset")) == F.size(
        "parts"
    )
    mismatch = raise_error(
        "A planned piece does not have exactly one document with its tokens"
    )
    return sequences.select(
        "sequence_id",
        when(is_complete & no_duplicates, concat(content, padding))
        .otherwise(mismatch)
        .alias("input_ids"),
        col("parts.piece").alias("pieces"),
    )
