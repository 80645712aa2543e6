"""Readers of feed files as they land: CSV, ZIP-archived CSV and ban-list text.

Files are read with Spark's ``binaryFile`` source and decoded on the
executors by ``mapInPandas``, one file per task: the decoder numbers lines
in file order (which Spark's CSV reader cannot), reads only the first
member of a ZIP archive, strips whitespace around header names and maps
them to the landed-table column names. The output has the landed-table
layout (``src_file``, ``line_no``, ``landed_at`` plus the feed's columns,
all as text), so every job can read raw files or landed tables alike.
A single file must fit in one task's memory.
"""

from __future__ import annotations

import io
import re
import zipfile
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Volatility feed headers carry their lettered field in parentheses; the
# landed column for each letter.
VOLATILITY_FIELDS = {
    "A": "underlying_close",
    "B": "underlying_prev_close",
    "C": "underlying_log_return",
    "D": "prev_underlying_vol",
    "E": "underlying_daily_vol",
    "F": "underlying_annual_vol",
    "G": "futures_close",
    "H": "futures_prev_close",
    "I": "futures_log_return",
    "J": "prev_futures_vol",
    "K": "futures_daily_vol",
    "L": "futures_annual_vol",
    "M": "applicable_daily_vol",
    "N": "applicable_annual_vol",
}

# Landed columns of the trades feed, in file order.
TRADES_COLUMNS = [
    "sgmt", "fin_instrm_tp", "fin_instrm_id", "tckr_symb", "xpry_dt", "strk_pric", "optn_tp",
    "opn_pric", "hgh_pric", "lw_pric", "cls_pric", "last_pric", "prvs_clsg_pric", "undrlyg_pric",
    "sttlm_pric", "opn_intrst", "chng_in_opn_intrst", "ttl_tradg_vol", "ttl_trf_val",
    "ttl_nb_of_txs_exctd", "new_brd_lot_qty", "rmks",
]
VOLATILITY_COLUMNS = ["symbol", *VOLATILITY_FIELDS.values()]
FILE_COLUMNS = ["src_file", "line_no", "landed_at"]


def snake_case(header: str) -> str:
    """``TckrSymb`` -> ``tckr_symb``: the trades feed's camel-case headers as column names."""
    return re.sub(r"(?<!^)(?=[A-Z])", "_", header.strip()).lower()


def volatility_column(header: str) -> str:
    """Landed column of a volatility header: its lettered field, or ``symbol``."""
    name = header.strip()
    letter = re.search(r"\(([A-N])\)", name)
    if letter:
        return VOLATILITY_FIELDS[letter.group(1)]
    return name.lower()


def _payload(content: bytes, path: str) -> bytes:
    if path.lower().endswith(".zip"):
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            return archive.read(archive.namelist()[0])
    return content


def _decoder(columns: list[str], rename) -> callable:
    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, modified, content in zip(batch["path"], batch["modificationTime"], batch["content"]):
                table = pd.read_csv(io.BytesIO(_payload(content, path)), dtype=str, keep_default_na=False,
                                    na_values=[""])
                table.columns = [rename(c) for c in table.columns]
                out = pd.DataFrame({c: table[c] if c in table.columns else None for c in columns})
                out.insert(0, "landed_at", modified)
                out.insert(0, "line_no", range(1, len(out) + 1))
                out.insert(0, "src_file", path.rsplit("/", 1)[-1])
                yield out.astype({c: object for c in columns})
    return decode


def _schema(columns: list[str]) -> str:
    return "src_file string, line_no int, landed_at timestamp, " + ", ".join(f"{c} string" for c in columns)


def read_feed_files(spark: SparkSession, path: str, feed: str) -> DataFrame:
    """Landed trades (``.csv.zip`` or ``.csv``) or volatility CSV files as a landed table, all text."""
    if feed == "trades":
        columns, rename = TRADES_COLUMNS, snake_case
    elif feed == "volatility":
        columns, rename = VOLATILITY_COLUMNS, volatility_column
    else:
        raise ValueError("feed must be 'trades' or 'volatility'")
    files = spark.read.format("binaryFile").load(path).select("path", "modificationTime", "content")
    return files.mapInPandas(_decoder(columns, rename), _schema(columns))


def typed_feed(lines: DataFrame, types: dict[str, str]) -> DataFrame:
    """Cast text columns of a decoded feed to the landed table's types (unparseable values become NULL)."""
    return lines.select(*[F.col(c).try_cast(types[c]).alias(c) if c in types else F.col(c) for c in lines.columns])


def read_ban_files(spark: SparkSession, path: str) -> DataFrame:
    """Ban-list files as raw lines (``src_file``, ``line_no``, ``landed_at``, ``line``)."""

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for p, modified, content in zip(batch["path"], batch["modificationTime"], batch["content"]):
                lines = content.decode("utf-8", errors="replace").split("\n")
                if lines and lines[-1] == "":
                    lines = lines[:-1]
                yield pd.DataFrame({
                    "src_file": p.rsplit("/", 1)[-1],
                    "line_no": range(1, len(lines) + 1),
                    "landed_at": modified,
                    "line": lines,
                })

    files = spark.read.format("binaryFile").load(path).select("path", "modificationTime", "content")
    return files.mapInPandas(decode, "src_file string, line_no int, landed_at timestamp, line string")
