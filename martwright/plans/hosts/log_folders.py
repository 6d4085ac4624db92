"""Incremental loading of host-written text logs, ``<host>/data_log_<yyyyMMdd>.txt``, into a typed table.

Each folder is named after its host, percent-encoded where the file system requires it. A name too long for one
folder ends with ``%`` and continues in a subfolder.
"""

from __future__ import annotations

import re
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.functions.dates import strict_date
from martwright.plans.hosts.records import parse_bodies
from martwright.sources import filesystem
from martwright.sources.datasets import literal_table
from martwright.sources.store import TableStore
from martwright.sources.workspace import materialize

RECORDS = "log_records"
FILES = "log_files"

_LOG_KEY = ["host", "log_day"]
_LOG_FILE_GLOB = f"data_log_{'[0-9]' * 8}.txt"
_SCHEME_AND_AUTHORITY = r"\A[\w+.-]+:(?://[^/]*)?"


def _with_host_and_day(files_df: DataFrame, folder: str) -> DataFrame:
    """Replace ``path`` with its parsed host and day. Drop files outside a host folder or with an invalid date."""
    root_path = re.sub(
        _SCHEME_AND_AUTHORITY,
        "",
        filesystem.qualify_path(files_df.sparkSession, folder),
    )
    relative_path = F.substr(
        F.regexp_replace("path", _SCHEME_AND_AUTHORITY, ""),
        F.lit(len(root_path.rstrip("/")) + 2),
    )
    encoded_host = F.regexp_replace(
        F.regexp_replace(relative_path, r"[^/]*\z", ""), r"%/|/\z", ""
    )
    host = F.coalesce(
        F.try_url_decode(F.replace(encoded_host, F.lit("+"), F.lit("%2B"))),
        encoded_host,
    )
    day = strict_date(
        F.regexp_replace(
            F.substring(relative_path, -12, 8), r"(\d{4})(\d\d)(\d\d)", "$1-$2-$3"
        )
    )
    parsed_df = files_df.filter(relative_path.contains("/")).withColumns(
        {"host": host, "log_day": day}
    )
    return parsed_df.drop("path").dropna(subset=_LOG_KEY)


def _find_emptied_logs(
    previous_df: DataFrame, listing_df: DataFrame, source_df: DataFrame, folder: str
) -> DataFrame:
    """Find known logs that are now empty. Scans skip them, so only file paths distinguish them from deleted logs."""
    missing_df = previous_df.join(listing_df, _LOG_KEY, "left_anti")
    paths = (
        []
        if missing_df.isEmpty()
        else [(unquote(path),) for path in source_df.inputFiles()]
    )
    return missing_df.join(
        _with_host_and_day(
            literal_table(source_df.sparkSession, paths, "path string"), folder
        ),
        _LOG_KEY,
    )


def load_log_folder(folder: str, store: TableStore) -> DataFrame:
    """Upsert the records of new and changed logs, and return all stored records.

    Changes are detected by file size and modification time. Files older than the oldest changed log are not opened.
    Records from deleted logs are retained. Records and file metadata are committed atomically, so an interrupted
    run is safe to retry.
    """
    spark = store.spark
    source_df = spark.read.format("binaryFile").load(
        folder, pathGlobFilter=_LOG_FILE_GLOB, recursiveFileLookup=True
    )
    logs_df = _with_host_and_day(source_df, folder)
    with store.transaction() as transaction:
        listing_df = logs_df.drop("content")
        previous_df = transaction.read(FILES, or_empty=listing_df.schema)
        listing_df = transaction.replace(FILES, listing_df)
        changed_df = materialize(
            listing_df.join(previous_df, listing_df.columns, "left_anti")
        )
        (min_mtime,) = changed_df.agg(F.min(F.unix_micros("modificationTime"))).first()
        no_records_df = changed_df
        if min_mtime is not None or RECORDS not in transaction:
            candidates_df = logs_df.filter(
                F.col("modificationTime") >= F.timestamp_micros(F.lit(min_mtime or 0))
            )
            records_df = parse_bodies(
                candidates_df.select(
                    *_LOG_KEY, F.col("content").cast("string").alias("body")
                )
            )
            updates_df = records_df.join(changed_df, _LOG_KEY, "left_semi").hint(
                "rebalance", "log_day"
            )
            no_records_df = changed_df.join(
                transaction.upsert(RECORDS, updates_df, _LOG_KEY, ["log_day"]),
                _LOG_KEY,
                "left_anti",
            )

        # An upsert cannot delete all of a log's records, so rewrite the table in that rare case.
        cleared_df = no_records_df.join(previous_df, _LOG_KEY, "left_semi").unionByName(
            _find_emptied_logs(previous_df, listing_df, source_df, folder)
        )
        if not cleared_df.isEmpty():
            stored_df = transaction.read(RECORDS)
            if not stored_df.join(cleared_df, _LOG_KEY, "left_semi").isEmpty():
                transaction.replace(
                    RECORDS,
                    stored_df.join(cleared_df, _LOG_KEY, "left_anti"),
                    ["log_day"],
                )
    return store.read(RECORDS)
