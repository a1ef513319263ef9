"""Validated ingestion of replay uploads.

Each replay export is one CSV upload. The raw rows arrive as a ``replays``
table tagged with ``source_file``; ``replay_files`` lists every upload with
its header (the column names in file order). Columns are matched by name,
never by position, and a bad file is rejected whole:

1. ``missing_column`` - the header lacks a required column;
2. ``bad_flag``       - some row's ``on_play`` or ``won`` is not one of
   1, 0, True, False (a blank counts as bad);
3. ``bad_integer``    - only for text inputs: a count or key column that is
   not an integer;
4. ``bad_card_token`` - some game-1 row holds a card-list token that is not a
   number.

Validation is one partial aggregation per file (bounded output: one row per
upload), so a file holding a large share of all rows never lands in one task.
Accepted rows are kept with a semi join against the accepted-file list. That
list is the output of an aggregation, so adaptive execution measures its real
size when the aggregation finishes and broadcasts it only when it is under
``spark.sql.adaptive.autoBroadcastJoinThreshold``; otherwise the join
shuffles.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, LongType, StringType

from replaylab.columns import (
    CARD_LIST_COLUMNS,
    COUNT_COLUMNS,
    FLAG_COLUMNS,
    INGESTED_COLUMNS,
    REQUIRED_COLUMNS,
)
from replaylab.functions.cards import VALID_LIST, parse_card_list
from replaylab.functions.flags import flag_to_int

INTEGER_COLUMNS = ["match_number", "game_number"] + COUNT_COLUMNS


@dataclass(frozen=True)
class IngestResult:
    """Accepted replay rows and the per-file manifest of one ingestion."""

    accepted: DataFrame
    manifest: DataFrame


def column_types(df: DataFrame) -> dict[str, DataType]:
    """Column name to type, read once (each schema access is a round trip to the JVM)."""
    return {f.name: f.dataType for f in df.schema.fields}


def _column_or_null(types: dict[str, DataType], name: str) -> Column:
    if name in types:
        return F.col(name)
    return F.lit(None).cast("string")


def _dtype(types: dict[str, DataType], name: str) -> DataType:
    return types.get(name, StringType())


def _as_int(types: dict[str, DataType], name: str) -> Column:
    c = _column_or_null(types, name)
    if isinstance(_dtype(types, name), StringType):
        return F.trim(c).try_cast("int")
    return c.cast("int")


def _is_bad_integer(types: dict[str, DataType], name: str) -> Column:
    c = _column_or_null(types, name)
    if isinstance(_dtype(types, name), StringType):
        return c.isNotNull() & F.trim(c).try_cast("int").isNull()
    return F.lit(False)


def _bad_list(c: Column) -> Column:
    return c.isNotNull() & (c != F.lit("")) & ~c.rlike(VALID_LIST)


def _card_list(types: dict[str, DataType], name: str) -> Column:
    if isinstance(_dtype(types, name), ArrayType):
        return F.col(name).cast(ArrayType(LongType()))
    return parse_card_list(_column_or_null(types, name))


def _missing_columns(header: Column) -> Column:
    required = F.array(*[F.lit(c) for c in REQUIRED_COLUMNS])
    return F.filter(required, lambda c: ~F.coalesce(F.array_contains(header, c), F.lit(False)))


def file_checks(replays: DataFrame) -> DataFrame:
    """Per-file row counts and validation flags (one row per file with rows)."""
    types = column_types(replays)
    bad_flag = F.lit(False)
    for name in FLAG_COLUMNS:
        bad_flag = bad_flag | flag_to_int(_column_or_null(types, name), _dtype(types, name)).isNull()
    bad_int = F.lit(False)
    for name in INTEGER_COLUMNS:
        bad_int = bad_int | _is_bad_integer(types, name)
    bad_token = F.lit(False)
    for name in CARD_LIST_COLUMNS:
        if not isinstance(_dtype(types, name), ArrayType):
            bad_token = bad_token | _bad_list(_column_or_null(types, name))
    game1 = _as_int(types, "game_number") == 1
    return replays.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.coalesce(game1, F.lit(False))).alias("game1_rows"),
        F.bool_or(bad_flag).alias("any_bad_flag"),
        F.bool_or(bad_int).alias("any_bad_integer"),
        F.bool_or(F.coalesce(game1, F.lit(False)) & bad_token).alias("any_bad_token"),
    )


def replay_manifest(replays: DataFrame, replay_files: DataFrame) -> DataFrame:
    """One row per upload: its rows, game-1 rows, and whether it is accepted and why not."""
    return manifest_of(file_checks(replays), replay_files)


def manifest_of(checks: DataFrame, replay_files: DataFrame) -> DataFrame:
    """The manifest of all uploads in ``replay_files`` from the ``file_checks`` of those with rows.

    A header-only upload has no replay rows, so the checks are left joined
    onto the upload list and its counts are 0.
    """
    files = replay_files.select("source_file", _missing_columns(F.col("header")).alias("missing"))
    joined = files.join(checks, "source_file", "left")
    reason = (
        F.when(F.size("missing") > 0, F.lit("missing_column"))
        .when(F.coalesce("any_bad_flag", F.lit(False)), F.lit("bad_flag"))
        .when(F.coalesce("any_bad_integer", F.lit(False)), F.lit("bad_integer"))
        .when(F.coalesce("any_bad_token", F.lit(False)), F.lit("bad_card_token"))
    )
    return joined.select(
        "source_file",
        F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce("game1_rows", F.lit(0)).cast("bigint").alias("game1_rows"),
        reason.isNull().alias("accepted"),
        reason.alias("reason"),
    )


def keep_names(keep: Sequence[str | tuple[str, str]]) -> list[str]:
    """Output names of extra columns: a name, or the alias of an ``(alias, column)`` pair."""
    return [k[0] if isinstance(k, tuple) else k for k in keep]


def _keep_columns(keep: Sequence[str | tuple[str, str]]) -> list[Column]:
    return [F.col(k[1]).alias(k[0]) if isinstance(k, tuple) else F.col(k) for k in keep]


def typed_replays(replays: DataFrame, keep: Sequence[str | tuple[str, str]] = ()) -> DataFrame:
    """Project raw replay rows to the validated schema (flags as 0/1, lists as id arrays)."""
    types = column_types(replays)
    cols = [F.col("source_file"), _column_or_null(types, "draft_id").cast("string").alias("draft_id")]
    for name in ["match_number", "game_number"]:
        cols.append(_as_int(types, name).alias(name))
    cols.append(flag_to_int(_column_or_null(types, "on_play"), _dtype(types, "on_play")).alias("on_play"))
    for name in COUNT_COLUMNS:
        cols.append(_as_int(types, name).alias(name))
    cols.append(flag_to_int(_column_or_null(types, "won"), _dtype(types, "won")).alias("won"))
    for name in CARD_LIST_COLUMNS:
        cols.append(_card_list(types, name).alias(name))
    cols += _keep_columns(keep)
    return replays.select(*cols)


def ingest_replays(
    replays: DataFrame,
    replay_files: DataFrame,
    keep: Sequence[str | tuple[str, str]] = (),
) -> IngestResult:
    """Validate replay uploads and return the typed accepted rows with the manifest.

    ``keep`` names extra raw columns (such as ``expansion``) to carry along
    after the validated ones; an ``(alias, column)`` pair renames one. Every row of an accepted file is kept, all games
    and repeated rows included.
    """
    manifest = replay_manifest(replays, replay_files)
    return IngestResult(accepted=accepted_replays(replays, manifest, keep), manifest=manifest)


def accepted_replays(replays: DataFrame, manifest: DataFrame, keep: Sequence[str | tuple[str, str]] = ()) -> DataFrame:
    """The typed rows of the uploads that ``manifest`` accepts."""
    files = manifest.where("accepted").select("source_file")
    return typed_replays(replays.join(files, "source_file", "left_semi"), keep)


def replay_ingest(replays: DataFrame, replay_files: DataFrame) -> DataFrame:
    """The validated replay table: accepted rows only, in the published column order."""
    return ingest_replays(replays, replay_files).accepted.select(*INGESTED_COLUMNS)


def games_ingest(games: DataFrame) -> DataFrame:
    """Game keys with the player's historical win-rate bucket, one row per games row."""
    return games.select(
        F.col("draft_id").cast("string").alias("draft_id"),
        F.col("match_number").cast("int").alias("match_number"),
        F.col("game_number").cast("int").alias("game_number"),
        F.col("user_game_win_rate_bucket").cast("double").alias("user_game_win_rate_bucket"),
    )
