"""Format chosen and rejected conversations as preference pairs with a shared prompt and masked completions."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payrisk.llm.arrays import lengths_to_offsets, to_list_array, iter_slices
from payrisk.llm.bpe import load_bpe_tokenizer
from payrisk.llm.chunks import BATCH_BYTES, ChunkTokenizer
from payrisk.llm.groups import with_group_aggregates
from payrisk.operators.sequences import with_row_number
from payrisk.sources.scratch import store

SIDES = ["chosen", "rejected"]
TURNS_PER_PAGE = 4_096


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders each turn as ``opening``, role, ``after_role``, text and ``closing``."""

    opening: str = "<|"
    after_role: str = "|>\n"
    closing: str = "<|end|>\n"
    trained_roles: tuple[str, ...] = ("assistant",)
    missing_role: str = "unknown"

    def segments(self, turns: Column) -> Column:
        """Render turn headers and bodies as (``text``, ``trained``). Only ``trained_roles`` bodies are trained on."""

        def render_turn(turn: Column) -> Column:
            header = F.concat(F.lit(self.opening), turn["role"], F.lit(self.after_role))
            body = F.concat(turn["text"], F.lit(self.closing))
            parts = [
                (header, F.lit(False)),
                (body, turn["role"].isin(*self.trained_roles)),
            ]
            return F.array(
                *[
                    F.struct(text.alias("text"), trained.alias("trained"))
                    for text, trained in parts
                ]
            )

        return F.flatten(F.transform(turns, render_turn))


def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    ranks_path: str,
    template: ChatTemplate = ChatTemplate(),
    page_turns: int = TURNS_PER_PAGE,
) -> DataFrame:
    """Build one training example per conversation from two tables of (``conv_id``, ``turn``, ``role``, ``text``).

    The common prefix of ``n_prompt_turns`` turns with matching role and text is rendered once, as ``prompt`` and
    ``prompt_ids``. Each side's remaining turns produce ``<side>``, ``<side>_ids`` and the loss mask ``<side>_mask``,
    which is true for tokens to train on. Headers and bodies are tokenized separately, so no token crosses a mask
    boundary regardless of the text. ``is_usable`` is true when both sides have tokens to train on; it is false if
    the sides are identical, or if one is missing or is a prefix of the other.

    An example is normally one row with ``page`` 0. Conversations longer than ``page_turns`` turns are paginated
    without truncation: each page's text, ids and masks continue from the previous page, so no task has to hold a
    very large conversation in memory.

    Turns are ordered by number (nulls last), then by role and text. Rows are deduplicated. Null text is treated as
    empty, null roles default to the template's ``missing_role``, and rows with a null ``conv_id`` are dropped.
    Other columns are ignored, and empty inputs return no rows.
    """
    turns = _union_sides(chosen, rejected, template.missing_role)
    if (
        turns.groupBy("conv_id", "side")
        .count()
        .where(F.col("count") > page_turns)
        .isEmpty()
    ):
        pairs = _align_turns(turns.withColumn("page", F.lit(0)))
        pairs = pairs.withColumn(
            "is_usable", _trains(template, "chosen") & _trains(template, "rejected")
        )
    else:
        numbered_turns = with_row_number(
            store(turns.distinct()), ["conv_id", "side"], ["turn"], "position"
        )
        pairs = _align_turns(
            numbered_turns.withColumn(
                "page", F.expr(f"CAST((position - 1) DIV {page_turns} AS INT)")
            )
        )
        pairs = _resolve_prompt_boundary(store(pairs), template)
    n_shared = F.col("n_prompt_turns")
    parts = {"prompt": F.slice("chosen", 1, n_shared)} | {
        s: F.slice(s, n_shared + 1, F.size(s)) for s in SIDES
    }
    pairs = pairs.withColumns(
        {part: template.segments(part_turns) for part, part_turns in parts.items()}
    )

    tokenizer = load_bpe_tokenizer(chosen.sparkSession, ranks_path)

    @F.arrow_udf("ids array<int>, mask array<boolean>")
    def tokenize_segments(segments: pa.Array) -> pa.Array:
        return _tokenize_with_mask(segments, tokenizer)

    pairs = pairs.withColumns(
        {f"{part}_tokens": tokenize_segments(part) for part in parts}
    )
    return pairs.select(
        "conv_id",
        "page",
        "n_prompt_turns",
        *[F.array_join(f"{part}.text", "").alias(part) for part in parts],
        *[F.col(f"{part}_tokens.ids").alias(f"{part}_ids") for part in parts],
        *[F.col(f"{side}_tokens.mask").alias(f"{side}_mask") for side in SIDES],
        "is_usable",
    )


def _union_sides(
    chosen: DataFrame, rejected: DataFrame, missing_role: str
) -> DataFrame:
    """Union both inputs as ``conv_id``, ``side``, and a ``turn`` struct that sorts in conversation order."""
    message = F.struct(
        F.coalesce("role", F.lit(missing_role)).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    turn = F.struct(
        F.isnull("turn").alias("is_unnumbered"), "turn", message.alias("said")
    ).alias("turn")
    chosen_turns, rejected_turns = (
        df.select("conv_id", F.lit(s).alias("side"), turn)
        for s, df in zip(SIDES, [chosen, rejected])
    )
    return chosen_turns.union(rejected_turns).where("conv_id IS NOT NULL")


def _align_turns(turns: DataFrame) -> DataFrame:
    """Collect both sides of each page into (``role``, ``text``) arrays and compute their common prefix length."""
    sides = [
        F.sort_array(F.collect_set(F.when(F.col("side") == s, F.col("turn"))))[
            "said"
        ].alias(s)
        for s in SIDES
    ]
    matches = F.zip_with(*SIDES, lambda left, right: left.eqNullSafe(right))
    prefix_length = F.array_position(F.array_append(matches, False), False) - 1
    return (
        turns.groupBy("conv_id", "page")
        .agg(*sides)
        .withColumn("n_prompt_turns", prefix_length.cast("int"))
    )


def _trains(template: ChatTemplate, side: str) -> Column:
    """Return whether ``side`` has a turn to train on after the prompt."""
    roles = F.slice(f"{side}.role", F.col("n_prompt_turns") + 1, F.size(side))
    return F.exists(roles, lambda role: role.isin(*template.trained_roles))


def _resolve_prompt_boundary(pages: DataFrame, template: ChatTemplate) -> DataFrame:
    """End the prompt on the first page where the sides differ, and compute ``is_usable`` across all pages."""
    divergent_page = F.when(F.col("chosen") != F.col("rejected"), F.col("page"))
    pages = with_group_aggregates(
        pages, ["conv_id"], "page", parting=(F.min, divergent_page)
    )
    n_prompt_turns = F.when(F.col("page") > F.col("parting"), 0).otherwise(
        F.col("n_prompt_turns")
    )
    trainable_aggs = {
        f"{side}_trains": (F.max, _trains(template, side)) for side in SIDES
    }
    pages = with_group_aggregates(
        pages.withColumn("n_prompt_turns", n_prompt_turns),
        ["conv_id"],
        "page",
        **trainable_aggs,
    )
    return pages.withColumn(
        "is_usable", F.col("chosen_trains") & F.col("rejected_trains")
    )


def _tokenize_with_mask(segments: pa.Array, tokenizer: ChunkTokenizer) -> pa.Array:
    texts, segment_mask = segments.flatten().flatten()
    ids, lengths = [np.zeros(0, np.int32)], []
    for tokens in map(tokenizer.encode, iter_slices([texts], BATCH_BYTES)):
        ids.append(tokens.ids.astype(np.int32))
        lengths += np.diff(tokens.bounds).tolist()
    offsets = lengths_to_offsets(lengths)[
        lengths_to_offsets(np.asarray(pc.list_value_length(segments)))
    ]
    columns = [np.concatenate(ids), np.repeat(np.asarray(segment_mask), lengths)]
    return pa.StructArray.from_arrays(
        [to_list_array(column, offsets) for column in columns], ["ids", "mask"]
    )
