"""Archive tables stored as slices: daily artifacts, ID tables and published monthly files."""

from collections.abc import Callable, Sequence
from datetime import date
from functools import cached_property, partial, reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    collect_set,
    count_if,
    isnull,
    lit,
    size,
    sort_array,
    struct,
    try_sum,
    xxhash64,
)

from swathbook import schemas
from swathbook.archive.day_layouts import (
    LEADING_COLUMNS,
    DayLayout,
    build_day_layout,
    group_compatible_layouts,
)
from swathbook.archive.slices import SliceTable
from swathbook.functions import boxes, wkb
from swathbook.functions.names import dataset_mission
from swathbook.functions.times import month_of_day
from swathbook.operators import attributes, changes, products
from swathbook.operators.columns import conform_to_schema, create_literal_table, quoted
from swathbook.operators.listings import get_data_files
from swathbook.operators.staging import materialize_summary, run_concurrently

_DAY_METADATA_COLUMNS = (
    "generation",
    "source_key",
    "source_md5s",
    "source_modified",
    "mission",
    "unused_columns",
)


class DayStore(SliceTable):
    """Typed products, one slice per platform and sensing day. Adopted days use only their latest generation."""

    keys = schemas.DAY_KEYS
    row_schema = schemas.STORED_PRODUCTS_SCHEMA
    manifest_notes = f"""
        generation string, source_key string, mission string, job string, run_date date, odata_found bigint,
        odata_missing bigint, no_geometry bigint, geometry_types array<string>, extent {boxes.BOX_TYPE},
        source_md5s array<string>, source_modified timestamp"""

    def folders(self) -> dict[str, Column]:
        return {
            "platform": col("platform"),
            "sensing_month": month_of_day("sensing_day"),
            "sensing_day": col("sensing_day"),
        }

    def order(self) -> list[Column]:
        return products.day_sort_order()

    def summary(self, df: DataFrame) -> dict[str, Column]:
        return {
            "odata_found": count_if("odata_found"),
            "odata_missing": count_if(~col("odata_found")),
            "no_geometry": count_if(isnull("geometry")),
            "geometry_types": wkb.geometry_types("geometry"),
            "extent": boxes.extent(col("bbox")),
        }

    def empty_summary(self) -> dict[str, Column]:
        return dict.fromkeys(
            ["odata_found", "odata_missing", "no_geometry"], lit(0)
        ) | {"geometry_types": array()}

    def adopted(self) -> DataFrame | None:
        if self._adopted is None:
            return None
        return self._adopted.join(
            self._adopted_days, [*self.keys, "generation"], "left_semi"
        )

    def days(self) -> DataFrame:
        """Return the ``generation`` and ``row_count`` of every stored day, including adopted days."""
        manifest_df = self.manifest().select(*self.keys, "generation", "row_count")
        if self._adopted is None:
            return manifest_df
        return manifest_df.unionByName(
            self._adopted_days.join(self.entries(), list(self.keys), "left_anti")
        )

    def save(
        self,
        df: DataFrame,
        days_df: DataFrame,
        job: str | Column,
        run_date: date | None = None,
        read_versions: list[str] | None = None,
    ) -> DataFrame:
        """Replace the days in the materialized ``days_df``, recording job and source metadata; see :meth:`replace`."""
        metadata_columns = [
            name for name in _DAY_METADATA_COLUMNS if name in days_df.columns
        ]
        run_columns = lit(job).alias("job"), lit(run_date).cast("date").alias(
            "run_date"
        )
        return self.replace(
            df,
            days_df.select(*self.keys, "row_count", *metadata_columns, *run_columns),
            read_versions,
        )

    def save_built(
        self,
        built_df: DataFrame,
        days_df: DataFrame,
        job: str | Column,
        run_date: date | None,
        read_versions: list[str],
        kept: Callable[[DataFrame], DataFrame] = lambda stored_df: stored_df,
    ) -> DataFrame:
        """Save newly built, staged products with :meth:`save`, converting their attributes to typed columns.

        Days flagged ``continues`` also retain the stored rows selected by ``kept``. Each day's schema is resolved
        independently. Days with compatible types are written together, so even a large batch needs few writes.
        """
        days_df = materialize_summary(
            self._with_layout_keys(
                conform_to_schema(days_df, "continues boolean"), built_df
            )
        )
        layouts_df = days_df.select(
            "layout", "attributes", "continues", "version", "unused_columns"
        )
        layouts = sorted(
            map(self._layout, layouts_df.dropDuplicates(["layout"]).toLocalIterator())
        )

        def save_group(group: list[DayLayout]) -> DataFrame:
            types = {
                name: data_type
                for layout in group
                for name, data_type in layout.types.items()
            }
            unused_columns = [
                (layout.key, sorted(types.keys() - layout.types.keys()))
                for layout in group
            ]
            metadata_df = create_literal_table(
                self.spark,
                "layout bigint, unused_columns array<string>",
                unused_columns,
            )
            group_days_df = materialize_summary(
                days_df.drop("attributes", "unused_columns").join(metadata_df, "layout")
            )
            return self.save(
                self._group_rows(built_df, group_days_df, group, types, kept),
                group_days_df,
                job,
                run_date,
                read_versions,
            )

        manifests = run_concurrently(
            self.spark,
            [partial(save_group, group) for group in group_compatible_layouts(layouts)],
        )
        return (
            reduce(DataFrame.unionByName, manifests)
            if manifests
            else self.manifest().limit(0)
        )

    def _with_layout_keys(self, days_df: DataFrame, built_df: DataFrame) -> DataFrame:
        """Add the columns that determine each day's schema, and their hash as the ``layout`` key."""
        keys = list(self.keys)
        attribute_types = sort_array(
            collect_list(struct("attribute", "data_type"))
        ).alias("attributes")
        stored_df = self.manifest().select(
            *keys,
            lit(True).alias("continues"),
            "version",
            "schema_id",
            "unused_columns",
        )
        return (
            days_df.join(
                attributes.resolve_types(built_df, keys)
                .groupBy(*keys)
                .agg(attribute_types),
                keys,
                "left",
            )
            .join(stored_df, [*keys, "continues"], "left")
            .withColumn(
                "layout",
                xxhash64("attributes", "continues", "schema_id", "unused_columns"),
            )
        )

    def _layout(self, day: Row) -> DayLayout:
        stored_schema = (
            (self._schema(day.version) if day.version else self._adopted.schema)
            if day.continues
            else ()
        )
        used_fields = (
            field
            for field in stored_schema
            if field.name not in (day.unused_columns or ())
        )
        stored_types = {
            field.name: field.dataType.simpleString() for field in used_fields
        }
        return build_day_layout(day.layout, dict(day.attributes or ()), stored_types)

    def _group_rows(
        self,
        built_df: DataFrame,
        days_df: DataFrame,
        layouts: list[DayLayout],
        types: dict[str, str],
        kept: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        keys = list(self.keys)
        column_names = sorted(types)
        new_columns = attributes.project_attributes(
            sorted({column for layout in layouts for column in layout.built})
        )
        new_df = built_df.join(days_df, keys, "left_semi")
        dfs = [
            new_df.select(*LEADING_COLUMNS, *new_columns, *schemas.FOOTPRINT_COLUMNS)
        ]
        incremental_days_df = days_df.where("continues").select(*keys, "generation")
        if not incremental_days_df.isEmpty():
            dfs.append(
                kept(self.read(incremental_days_df))
                .drop("generation")
                .join(incremental_days_df, keys)
            )

        schema = schemas.to_ddl(
            schemas.ORIGIN_COLUMNS
            | {quoted(name): types[name] for name in column_names}
        )
        columns = [
            *LEADING_COLUMNS,
            *map(quoted, column_names),
            *schemas.FOOTPRINT_COLUMNS,
        ]
        return reduce(
            DataFrame.union,
            (conform_to_schema(df, schema).select(*columns) for df in dfs),
        )

    @cached_property
    def _adopted_days(self) -> DataFrame:
        return materialize_summary(products.get_latest_generations(self._adopted))


class IdTables(SliceTable):
    """Name and modification timestamp of every product as of the last sync, one slice per platform and year.

    These tables are much smaller than the day store and let a sync detect changed days without reading any daily data.
    ``generation`` is the generation of the row's source file, and is null for adopted rows.
    """

    keys = schemas.YEAR_KEYS
    row_schema = (
        schemas.TABLE_SCHEMAS["id_snapshot"]
        + ", sensing_year string, generation string"
    )

    def order(self) -> list[Column]:
        return [col("sensing_day"), col("name"), col("modification_date")]

    def adopted(self) -> DataFrame | None:
        if self._adopted is None:
            return None
        return changes.with_year(self._adopted).withColumn(
            "generation", lit(None).cast("string")
        )

    def save(self, ids_df: DataFrame, years_df: DataFrame) -> DataFrame:
        """Replace the platform-year slices in ``years_df``. Every row of ``ids_df`` must belong to one of them."""
        counts_df = ids_df.select(*self.keys, lit(1).alias("rows")).union(
            years_df.select(*self.keys, lit(0))
        )
        return self.replace(
            ids_df,
            materialize_summary(
                counts_df.groupBy(*self.keys).agg(F.sum("rows").alias("row_count"))
            ),
        )


class MonthlyFiles(SliceTable):
    """Published STAC items, one slice per dataset and month.

    ``listing`` contains files published before this table existed; they remain valid until they are replaced.
    """

    keys = schemas.FILE_KEYS
    row_schema = f"""
        dataset string, file_month string, collection string, type string, stac_version string, id string,
        geometry binary, bbox {boxes.BOX_TYPE}, datetime timestamp, start_datetime timestamp, end_datetime timestamp,
        created timestamp, published timestamp, updated timestamp, expires timestamp, `source:id` string,
        `source:platform` string, `source:sensing_day` string, `source:odata_found` boolean"""
    manifest_notes = f"""
        source_days bigint, csv_only_items bigint, first_datetime timestamp, last_datetime timestamp,
        last_updated timestamp, total_bytes bigint, geometry_types array<string>, extent {boxes.BOX_TYPE}"""

    def __init__(self, spark: SparkSession, root: str, listing: DataFrame):
        super().__init__(spark, root)
        self._listing = listing

    def order(self) -> list[Column]:
        within_day_order = products.day_sort_order(
            "datetime", "source:name", "source:id"
        )
        return [col("source:sensing_day"), col("source:platform"), *within_day_order]

    def summary(self, df: DataFrame) -> dict[str, Column]:
        return {
            "source_days": size(
                collect_set(struct("source:platform", "source:sensing_day"))
            ).cast("bigint"),
            "csv_only_items": count_if(~col("source:odata_found")),
            "first_datetime": F.min("datetime"),
            "last_datetime": F.max("datetime"),
            "last_updated": F.max("updated"),
            "total_bytes": try_sum("assets.product.file:size"),
            "geometry_types": sort_array(wkb.geometry_types("geometry")),
            "extent": boxes.extent(col("bbox")),
        }

    def months(self) -> DataFrame:
        """Return the keys of all published months, including those that predate this table."""
        return (
            self.manifest()
            .select(*self.keys)
            .union(self.earlier_files().select(*self.keys))
        )

    def earlier_files(self) -> DataFrame:
        """Return the data files in the listing that this table has neither replaced nor removed."""
        return get_data_files(self._listing).join(
            self.entries(), list(self.keys), "left_anti"
        )

    def scan_months(
        self, missions: Sequence[str] = (), start_month: str | None = None
    ) -> list[DataFrame]:
        """Read items for ``missions`` from ``start_month`` onward, one DataFrame per schema. Other files are pruned."""
        manifest_df = self.manifest().where(col("file_month") >= (start_month or ""))
        return self.scans(
            manifest_df.where(dataset_mission("dataset").isin(*missions))
            if missions
            else manifest_df
        )
