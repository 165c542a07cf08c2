"""Streaming jobs over source data: catalogue chunks, catalogue lines and record pages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    current_timestamp,
    equal_null,
    expr,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from swathbook import schemas
from swathbook.archive import Archive
from swathbook.functions.names import parse_catalogue_key
from swathbook.functions.times import month_of_day, parse_time
from swathbook.operators import catalogue, products
from swathbook.operators.staging import materialize_summary, filter_by_keys, staged
from swathbook.sources import catalogue_csv, record_pages
from swathbook.sources.filesystem import literal_path
from swathbook.streaming.outputs import BatchTable, Outputs, UpsertTable

JOB = "stream"
ADDITION_JOB = "stream_addition"
LINE_COLUMNS = ("line_id", "name", "content_length", "modification_date")

_DAY_KEYS = list(schemas.DAY_KEYS)


class CatalogueIngest:
    """Incrementally updates an archive's days as catalogue chunks arrive.

    Valid chunks are persisted, and each day affected by a micro-batch is rebuilt from all chunks of its current
    file. The store therefore depends only on which chunks have arrived, not on ordering, batching or duplicates.

    For a day built by another job, the stream may have seen only some of the chunks. A higher generation still
    replaces that day, but chunks of the same generation only add missing ids.
    """

    def __init__(self, archive: Archive):
        self._archive = archive
        self._kept_pieces = f"{archive.root}/accepted_pieces"

    def start(self, chunks: DataFrame, outputs: Outputs) -> list[StreamingQuery]:
        """Start upserting valid chunks and appending rejected ones to ``refused_pieces`` with a ``refusal`` reason."""
        validated = catalogue_csv.validate_chunks(chunks).select(
            *chunks.columns, "refusal"
        )
        return [
            outputs.start_batches(
                validated.where(isnull("refusal")),
                "catalogue_ingest",
                lambda batch_df, _: self._upsert(batch_df),
            ),
            outputs.start_appending(
                validated.where(isnotnull("refusal")), "refused_pieces"
            ),
        ]

    def _upsert(self, batch_df: DataFrame) -> None:
        store = self._archive.days
        platforms = self._archive.tables.platforms
        chunks = (
            batch_df.select(
                "piece_id", "file_key", "listed_md5", "landed_at", "csv_text"
            )
            .withColumns(parse_catalogue_key("file_key", platforms.label))
            .where(platforms.is_known())
            .withColumn("sensing_month", month_of_day("sensing_day"))
        )
        # A retried batch appends duplicate chunks, which is safe because only the first line per id is used.
        chunks.write.mode("append").partitionBy("sensing_month").parquet(
            self._kept_pieces, compression="zstd"
        )

        read_state = store.state()
        stored_days = store.days().join(
            store.manifest().select(*_DAY_KEYS, "job"), _DAY_KEYS, "left"
        )
        is_append = expr("generation <=> landed") & ~equal_null("job", lit(JOB))
        affected_days = materialize_summary(
            chunks.groupBy(*_DAY_KEYS, "sensing_month")
            .agg(F.max("generation").alias("landed"))
            .join(stored_days, _DAY_KEYS, "left")
            .where("landed >= coalesce(generation, '')")
            .select(
                *_DAY_KEYS,
                "sensing_month",
                is_append.alias("continues"),
                col("row_count").alias("stored_rows"),
            )
        )
        if not affected_days.isEmpty():
            all_chunks = self._archive.tables.spark.read.schema(chunks.schema).parquet(
                literal_path(self._kept_pieces)
            )
            self._rebuild(
                filter_by_keys(
                    all_chunks, affected_days, ["sensing_month", *_DAY_KEYS]
                ),
                affected_days,
                read_state,
            )

    def _rebuild(
        self, chunks: DataFrame, affected_days: DataFrame, read_state: list[str]
    ) -> None:
        store = self._archive.days
        platforms = self._archive.tables.platforms
        provenance = chunks.groupBy("file_key").agg(
            *catalogue_csv.file_provenance_aggregates()
        )
        files = materialize_summary(
            catalogue.get_current_files(chunks, platforms)
            .join(provenance, "file_key")
            .join(affected_days, _DAY_KEYS)
        )
        existing_products = store.read(affected_days.where("continues"))
        listed_rows = catalogue.get_listed_rows(
            catalogue_csv.explode_lines(chunks), files, platforms
        )
        with (
            staged(
                listed_rows.join(existing_products, [*_DAY_KEYS, "id"], "left_anti")
            ) as new_rows,
            staged(
                products.build_products(
                    products.with_records(
                        new_rows, self._archive.records().lookup(new_rows)
                    )
                )
            ) as new_products,
        ):
            row_count = expr("coalesce(count, 0) + if(continues, stored_rows, 0)")
            days = materialize_summary(
                files.join(new_products.groupBy(*_DAY_KEYS).count(), _DAY_KEYS, "left")
                .where("count > 0 OR NOT continues")
                .withColumns(
                    {
                        "source_key": col("file_key"),
                        "row_count": row_count,
                        "mission": platforms.mission(),
                    }
                )
            )
            self._archive.changed_days.append(days)
            store.save_built(
                new_products,
                days,
                when(col("continues"), ADDITION_JOB).otherwise(JOB),
                None,
                read_state,
            )


def start_first_lines(lines: DataFrame, outputs: Outputs) -> list[StreamingQuery]:
    """Append the first line per file and id to ``first_lines``, dropping duplicates however late they arrive.

    ``dropDuplicates`` would keep an arbitrary line among duplicates in the same batch. Instead, an aggregation
    selects the first line, and the first and last batch timestamps distinguish new ids from previously seen ones.
    """
    line = struct(*LINE_COLUMNS)
    seen_ids = (
        catalogue.drop_missing_ids(lines)
        .withColumn("batch_time", current_timestamp())
        .groupBy("file_key", "id")
        .agg(
            F.min(line).alias("first"),
            F.min("batch_time").alias("first_seen"),
            F.max("batch_time").alias("last_seen"),
        )
    )
    new_lines = seen_ids.where("first_seen = last_seen").select(
        "file_key", "id", "first.*"
    )
    return [
        outputs.start_batches(
            new_lines, "first_lines", get_first_lines_table(outputs).write
        )
    ]


def get_first_lines_table(outputs: Outputs) -> BatchTable:
    """Return the output table of :func:`start_first_lines`."""
    return outputs.batch_table("first_lines")


def start_record_upserts(pages: DataFrame, outputs: Outputs) -> list[StreamingQuery]:
    """Upsert each product's last-modified record into ``records`` and route invalid pages to ``unreadable_pages``."""
    fields_ddl = "Id string, Name string, ModificationDate string, ContentLength string"
    version = struct(
        parse_time("record.ModificationDate").alias("modification_date"),
        "page_id",
        "element",
        col("record.Name").alias("name"),
        col("record.ContentLength").try_cast("bigint").alias("content_length"),
    )
    latest_records = (
        record_pages.parse_page_records(pages, fields_ddl, exact_numbers=False)
        .select("id", version.alias("version"))
        .groupBy("id")
        .agg(F.max("version").alias("newest"), count("*").alias("deliveries"))
        .select(
            "id",
            "newest.name",
            "newest.modification_date",
            "newest.content_length",
            "newest.page_id",
            "deliveries",
        )
    )
    return [
        outputs.start_batches(
            latest_records, "records", get_latest_records_table(outputs).write
        ),
        outputs.start_appending(
            record_pages.filter_unreadable_pages(pages), "unreadable_pages"
        ),
    ]


def get_latest_records_table(outputs: Outputs) -> UpsertTable:
    """Return the output table of :func:`start_record_upserts`."""
    return outputs.upsert_table("records", ["id"])
