"""Loading exported files into the tables that the studies start from.

Replay and game exports are folders of CSV files whose columns differ in order
and number from file to file, so each file's own header says where its columns
stand. The headers are read first, in tasks that open only the beginning of
each file. All files are then read together, however many different headers
there are, and each row takes its cells from the places that its file's header
gives; cells that no table needs are not parsed. Several tasks share a large
file, unless line breaks within its cells need it to be read from its start.

The card catalogue and the land-finder list are small CSV files, and saved
card-search pages are JSON files.
"""

from __future__ import annotations

import csv
import io
import os
from collections.abc import Iterator, Mapping
from urllib.parse import quote

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from replaylab.columns import CARD_LIST_COLUMNS
from replaylab.functions.flags import flag_to_int
from replaylab.sources.sinks import cut_lineage, write_table
from replaylab.sources.tables import table_path

# Columns of the stored tables, with how their cells are read.
REPLAY_CELLS = {
    "expansion": "string", "event_type": "string", "draft_id": "string", "draft_time": "timestamp", "build_index": "int",
    "match_number": "int", "game_number": "int", "game_time": "timestamp", "rank": "string", "opp_rank": "string",
    "main_colors": "string", "splash_colors": "string", "on_play": "string", "num_mulligans": "int", "opp_num_mulligans": "int",
    "opp_colors": "string", "num_turns": "int", "won": "string", **{name: "string" for name in CARD_LIST_COLUMNS}}
GAME_CELLS = {
    "draft_id": "string", "match_number": "int", "game_number": "int", "expansion": "string", "event_type": "string",
    "game_time": "timestamp", "user_game_win_rate_bucket": "double", "user_n_games_bucket": "int", "rank": "string", "won": "flag"}
CARD_CELLS = {
    "id": "bigint", "expansion": "string", "name": "string", "rarity": "string", "color_identity": "string", "mana_value": "int",
    "types": "string", "is_booster": "boolean"}
CSV_NAMES = "*.[cC][sS][vV]*"
PAGE_TYPE = ("page_id bigint, query string, page int, next_page string, has_more boolean, "
             "data array<struct<id: bigint, name: string, types: string>>")


def _open(path: str):
    """The bytes of a file as Spark names it, unpacked if its name ends in .gz, .bz2 or the like."""
    from pyarrow import fs

    if path.startswith("file:"):
        return fs.LocalFileSystem().open_input_stream("/" + path.removeprefix("file:").lstrip("/"))
    system, name = fs.FileSystem.from_uri(quote(path, safe=":/@?=&"))
    return system.open_input_stream(name)


def _first_lines(files: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for some in files:
        headers, crlf = [], []
        for path in some["path"]:
            with _open(path) as data, io.TextIOWrapper(data, "utf-8-sig", newline="") as text:
                lines: list[str] = []
                headers.append(next(csv.reader(lines.append(line) or line for line in text), []))
                crlf.append(bool(lines) and lines[-1].endswith("\r\n"))
        yield some.assign(header=headers, crlf=crlf)


def csv_headers(spark: SparkSession, path: str) -> DataFrame:
    """Every CSV file at ``path`` (a folder or a pattern), those without rows included.

    Files without a single byte are left out, as Spark does not read them.
    Columns: ``source_file`` (the file's name), ``header`` (its column names
    in order), ``crlf`` (whether its lines end in a
    carriage return and a line feed) and ``uploaded_at`` (when it was last
    written).
    """
    files = spark.read.format("binaryFile").load(path).select("path", "modificationTime")
    named = files.where(F.lower("path").rlike(r"\.csv(\.[a-z0-9]+)?$"))
    read = named.mapInPandas(_first_lines, "path string, modificationTime timestamp, header array<string>, crlf boolean")
    return read.select(F.substring_index("path", "/", -1).alias("source_file"), "header", "crlf",
                       F.col("modificationTime").alias("uploaded_at"))


def _instant(cell: Column) -> Column:
    """Time stamps without an offset are in UTC, whatever the session's time zone."""
    return F.coalesce(F.when(cell.rlike(r"[ T]\d+:\d+:[\d.]+$"), F.concat(cell, F.lit("Z"))), F.when(
        cell.rlike(r"^\d+-\d+-\d+$"), F.concat(cell, F.lit(" 00:00:00Z"))), cell).try_cast("timestamp")


def _typed(cell: Column, kind: str) -> Column:
    cell = F.nullif(cell, F.lit(""))
    if kind == "timestamp":
        return _instant(cell)
    if kind == "flag":
        return flag_to_int(cell)
    if kind in ("int", "bigint"):  # some tools write whole numbers as 3.0
        return F.when(F.contains(cell, F.lit(".")), F.regexp_replace(cell, r"\.0*$", "")).otherwise(cell).try_cast(kind)
    return cell if kind == "string" else cell.try_cast(kind)


def _files_with_broken_lines(spark: SparkSession, path: str) -> list[str]:
    """Names, as Spark gives them, of the files in which a line isn't a row: a cell goes on in the next line, or all is blank."""
    lines = spark.read.text(path, lineSep="\n", pathGlobFilter=CSV_NAMES)
    odd_quotes = F.size(F.split("value", '"')) % 2 == 0
    broken = lines.where(odd_quotes | F.col("value").rlike(r"\A[\x00-\x20]+\z"))
    return [row.file_name for row in broken.select("_metadata.file_name").distinct().collect()]


def read_by_header(spark: SparkSession, path: str, headers: DataFrame, cells: Mapping[str, str]) -> DataFrame:
    """All rows of the CSV files at ``path``, their columns found by name in each file's header.

    ``headers`` comes from ``csv_headers`` and should be a stored table.
    Returns ``source_file`` and the columns of ``cells``. A column that a file
    lacks is null in its rows, and so is an empty cell or one that doesn't
    read as its type. Text stays as written, line breaks included; a file
    with line breaks in its cells is read by one task, others by several.
    """
    places = F.array(*[F.array_position("header", name).cast("int") for name in cells])  # from 1; 0 for an absent column
    files = headers.select("source_file", places.alias("places"), F.size("header").alias("width"), "crlf")
    used = files.agg(F.array_sort(F.array_distinct(F.flatten(F.collect_set("places")))).alias("places"), F.max("width").alias("width")).first()
    columns = ", ".join(f"cell_{i} string" for i in range(1, (used.width or 0) + 1)) or "cell_1 string"
    needed = [i for i in used.places if i > 0]
    name = F.col("_metadata.file_name")
    # Spark escapes special characters in the names of the files that rows come from.
    file = F.url_decode(F.replace(name, F.lit("+"), F.lit("%2B")))

    def scan(several_lines: bool) -> DataFrame:
        rows = spark.read.schema(columns).csv(path, header=True, multiLine=several_lines, lineSep="\n", quote='"', escape='"',
                                              enforceSchema=True, pathGlobFilter=CSV_NAMES)
        return rows.where(name.isin(broken) if several_lines else ~name.isin(broken)).select(
            file.alias("source_file"), F.array(*[F.col(f"cell_{i}") for i in needed]).cast("array<string>").alias("cells"))

    broken = _files_with_broken_lines(spark, path)
    found = scan(False).union(scan(True)) if broken else scan(False)
    order = F.transform("places", lambda place: F.array_position(F.array(*map(F.lit, needed)).cast("array<int>"), place).cast("int") - 1)
    # Lines are cut at line feeds, so that others within a cell stay; the last cell may end in the rest of a line end.
    last = F.when(F.col("crlf"), F.array_position(F.array(*map(F.lit, needed)).cast("array<int>"), F.col("width")).cast("int") - 1)
    placed = found.join(F.broadcast(files.select("source_file", order.alias("order"), last.alias("last"))), "source_file")

    def cell(i: Column) -> Column:
        text = F.get("cells", i)
        return F.when(i == F.col("last"), F.regexp_replace(text, r"\r\z", "")).otherwise(text)

    # The cells are put in order once for each row, not once for each use of a cell.
    ordered = placed.select("source_file", F.transform("order", cell).alias("cells"))
    return ordered.select("source_file", *[_typed(F.get("cells", F.lit(i)), kind).alias(name) for i, (name, kind) in enumerate(cells.items())])


def load_exports(spark: SparkSession, replay_path: str, games_path: str, out_dir: str) -> None:
    """Load replay and game exports into the tables ``replays``, ``replay_files`` and ``games`` under ``out_dir``.

    No file is rejected here: ``replay_files`` lists each one with its header,
    and the studies judge it when they read the rows. Set and event of a file
    come from its name, ``<anything>.<set>.<event>.<anything>.csv``.
    """
    name = F.split("source_file", r"\.")
    headers = cut_lineage(spark, csv_headers(spark, replay_path), "replay_headers")
    write_table(headers.select("source_file", F.get(name, F.lit(1)).alias("expansion"), F.get(name, F.lit(2)).alias("event_type"),
                               "header", "uploaded_at"), table_path(out_dir, "replay_files"))
    write_table(read_by_header(spark, replay_path, headers, REPLAY_CELLS), table_path(out_dir, "replays"))
    game_files = cut_lineage(spark, csv_headers(spark, games_path), "game_files")
    write_table(read_by_header(spark, games_path, game_files, GAME_CELLS).drop("source_file"), table_path(out_dir, "games"))


def load_card_files(spark: SparkSession, cards_csv: str, finders_csv: str, pages_path: str, out_dir: str) -> None:
    """Load the tables ``cards``, ``land_finders`` and ``card_pages`` under ``out_dir``.

    ``pages_path`` holds one JSON object per file, on one or more lines; absent
    fields are null. Empty names in the land-finder list are left out.
    """
    for path, name, cells in ((cards_csv, "cards", CARD_CELLS), (finders_csv, "land_finders", {"name": "string"})):
        rows = read_by_header(spark, path, cut_lineage(spark, csv_headers(spark, path), "card_headers"), cells).drop("source_file")
        write_table(rows.where("name is not null") if name == "land_finders" else rows, table_path(out_dir, name))
    write_table(spark.read.schema(PAGE_TYPE).json(pages_path, multiLine=True), table_path(out_dir, "card_pages"))
