"""Synthetic tables with a high proportion of edge cases.

Values are sampled from small pools to produce duplicate IDs, names and timestamps, touching bounding boxes and exact
boundary values. Nullable columns are often null. Some timestamps, checksums and pages are intentionally malformed.
"""

import json
import random
from datetime import timedelta

from swathbook.schemas import CSV_COLUMNS
from tests import builders as b
from tests.plain_geometry import multipolygon_wkb, point_wkb, polygon_wkb, rectangle

DAYS = [
    (platform, day)
    for platform in ("S1A", "S1C", "S2A", "S3A", "S5P", "S9Z")
    for day in ("20241204", "20250109", "20250110", "20250203")
]
GENERATION_DATES = ("20250101", "20250204", "20250205")
VALID_TIMESTAMPS = (
    "2024-03-10T07:00:00.12",
    "2024-03-10T07:00:00.1209999Z",
    " 2024-03-10T02:30:00.120-04:30 ",
    "2024-11-03T05:30:00",
    "1969-12-31T23:59:59.9995",
    "",
    " ",
    None,
)
INVALID_TIMESTAMPS = ("NA", "2024-03-10", "2024-02-30T00:00:00", "2024-03-10 07:00:00")
PRODUCT_TYPES = (
    *(
        "IW_GRDH_1S-COG",
        "WVXSLC__1S",
        "WV_OCN__2S",
        "IW_ETA__AX",
        "IW_RAW__0S",
        "AUX_GRD",
        "AUX",
        "S2MSI2A",
        "S2MSI2Ap",
    ),
    *(
        "OL_2_LFR___",
        "SR_2_LAN__HY_",
        "SY_2_V10___",
        "SYX",
        "L2__NO2___",
        "L1B_RA_BD1",
        "",
        None,
    ),
)
DATASETS = (
    "sentinel-1-grd",
    "sentinel-1-slc",
    "sentinel-2-l1c",
    "sentinel-2-l2a",
    "sentinel-2-l2a",
    "sentinel-1-aux",
    "solo",
)
MONTHS = ("2023-12", "2024-01", "2024-03")
START = b.at("2023-12-20T00:00:00")


def generate_tables(seed):
    """Return generated rows keyed by table name."""
    return _Generator(seed).tables()


class _Generator(random.Random):
    def one_of(self, *values):
        return self.choice(values)

    def with_nulls(self, null_rate=0.06, **values):
        return {
            name: None if self.random() < null_rate else value
            for name, value in values.items()
        }

    def time_text(self):
        return self.choice(
            INVALID_TIMESTAMPS if self.random() < 0.006 else VALID_TIMESTAMPS
        )

    def instant(self):
        jitter = self.one_of(0, 0, 0, 1, 60_000_000, 120_000_001)
        return START + timedelta(hours=12 * self.randrange(170), microseconds=jitter)

    def product_id(self):
        number = self.randrange(40)
        return b.make_uuid(number) if number > 3 else f"tmp-{number}"

    def name(self):
        return self.one_of(*"abcdefgh", "A", "é.nc", "x.zip.SAFE", "x_TRIAL", None)

    def key(self, platform, day):
        key = b.make_file_key(platform, day, self.choice(GENERATION_DATES))
        return self.one_of(
            key,
            key,
            key,
            key,
            key.replace(".csv", ".CSV"),
            "copy/" + key,
            key.replace("_EO", ""),
        )

    def line(self):
        return dict(
            id=self.one_of(*(self.product_id() for _ in range(12)), "", None),
            name=self.name(),
            content_length=self.one_of(
                "7", "-3", "12.5", "NA", "99999999999999999999", None
            ),
            **{
                name: self.time_text()
                for name in (
                    "ingestion_date",
                    "content_start",
                    "content_end",
                    "modification_date",
                )
            },
            checksum_algorithm=self.one_of("MD5", "md5", "Blake3", "SHA1", None),
            checksum_value=self.one_of("c1", "c2", None),
            s3_path=self.one_of("s3://a/b", "/a;b", "//a", 'a"b"', "", None),
        )

    def piece(self, piece_id, file_key):
        headers = self.sample(list(CSV_COLUMNS), self.one_of(*[11] * 5, 9))
        text = b.make_csv_text(
            [self.line() for _ in range(self.randrange(8))],
            headers,
            self.one_of("\n", "\r\n", "\n\n"),
        )
        row = b.piece(piece_id, file_key, text, landed_at=self.instant())
        return row | {
            "listed_md5": self.one_of(*[row["listed_md5"]] * 12, "", None, "damaged")
        }

    def record(self):
        values = (
            7,
            7.9,
            -7.9,
            "7",
            "7.5",
            "TRUE",
            False,
            None,
            "soon",
            VALID_TIMESTAMPS[1],
        )
        attributes = [b.attribute("productType", self.choice(PRODUCT_TYPES))] + [
            b.attribute(name, self.choice(values), value_type)
            for name, value_type in self.choices(
                [
                    *[
                        ("orbitNumber", "Integer"),
                        ("cloudCover", "Double"),
                        ("processingDate", "DateTimeOffset"),
                    ],
                    *[
                        ("online", "Boolean"),
                        ("Online", "Guid"),
                        ("datatakeID", "Integer"),
                        ("datatakeId", "Integer"),
                    ],
                    *[
                        ("mixed", "Integer"),
                        ("mixed", "Double"),
                        ("a.`b c", None),
                        ("platform", "String"),
                        ("", "String"),
                    ],
                ],
                k=5,
            )
        ]
        return self.with_nulls(
            Id=self.product_id(),
            Name=self.name(),
            ContentLength=self.one_of(5, 6, 5.5),
            Online=self.one_of(True, False),
            **{
                name: self.time_text()
                for name in (
                    "OriginDate",
                    "PublicationDate",
                    "ModificationDate",
                    "EvictionDate",
                )
            },
            ContentDate={"Start": self.time_text(), "End": self.time_text()},
            S3Path=self.one_of("/r/x", ""),
            Checksum=[
                {
                    "Algorithm": self.one_of("md5", "MD5", "BLAKE3"),
                    "Value": self.one_of("r1", "r2", None),
                }
                for _ in range(2)
            ],
            Assets=[
                {
                    "Type": self.one_of("QUICKLOOK", "quicklook"),
                    "DownloadLink": f"link-{i}",
                }
                for i in range(2)
            ],
            Attributes=attributes,
        )

    def page(self, page_id):
        elements = [
            self.one_of(*(self.record() for _ in range(9)), 5, None) for _ in range(3)
        ]
        text = json.dumps({"value": elements}, indent=self.one_of(None, 1))
        text = self.one_of(*[text] * 9, text[:-1], '{"detail": "busy"}')
        row = b.page(page_id, text, self.one_of("day", "id"), self.one_of("S1A", "S2A"))
        return row | {"fetched_at": self.instant()}

    def footprint(self):
        x = self.randrange(-12, 12) / 2
        y = self.randrange(-8, 8) / 2
        size = self.one_of(1, 2, 4)
        shell = rectangle(x, y, x + size, y + size)
        hole = rectangle(x + size / 4, y + size / 4, x + size * 0.75, y + size * 0.75)
        antimeridian_parts = [rectangle(178, y, 180, y + size)], [
            rectangle(-180, y, -179, y + size)
        ]
        bbox = b.make_bbox(x, y, x + size, y + size)
        return self.one_of(
            dict(
                geometry=polygon_wkb(rectangle(0, 0, 4, 4)),
                bbox=b.make_bbox(0, 0, 4, 4),
            ),
            dict(geometry=polygon_wkb(shell[::-1]), bbox=bbox),
            dict(geometry=polygon_wkb(shell, hole), bbox=bbox),
            dict(geometry=polygon_wkb(shell[:2] + shell[3:]), bbox=bbox),
            dict(geometry=polygon_wkb([*shell[:2], hole[0], *shell[3:]]), bbox=bbox),
            dict(
                geometry=multipolygon_wkb(*antimeridian_parts),
                bbox=b.make_bbox(-180, y, 180, y + size),
            ),
            dict(geometry=point_wkb(x, y), bbox=b.make_bbox(x, y, x, y)),
        )

    def stored(self, platform, day, generation, number):
        keys = dict(
            id=b.make_uuid(number),
            platform=platform,
            sensing_day=day,
            generation=generation,
        )
        return dict(keys, odata_found=self.random() < 0.8) | self.with_nulls(
            0.15,
            name=self.name(),
            content_start=self.one_of(START, self.instant()),
            content_length=self.randrange(100),
            modification_date=b.at(
                self.one_of("2024-03-10T07:00:00.120500", "2024-11-03T05:30:00")
            ),
            eviction_date=b.at(
                self.one_of("9999-12-31T23:59:59.999999", "2261-12-31T23:59:59")
            ),
            s3_path=self.one_of("s3://a", "/a", "a", ""),
            quicklook_url=self.one_of("link", None),
            product_type=self.choice(PRODUCT_TYPES),
            platform_short_name=self.one_of("SENTINEL-1", "SENTINEL-5P", ""),
            platform_serial_identifier=self.one_of("A", None),
            instrument_short_name="OLCI",
            timeliness=self.one_of("NRT-3h", "NR", "NT", "nt"),
            processing_mode=self.one_of("OFFL", "RPRO"),
            operational_mode="IW",
            polarisation_channels=self.one_of("VV&VH", "HH&", ""),
            swath_identifier=self.one_of(" IW1, IW2,", "IW"),
            tile_id="32UQD",
            origin=self.one_of("HERE", "[]"),
            processing_center=self.one_of("THERE", "", None),
            processor_name="processor",
            processor_version=self.one_of("003.84", "0003.84", "020708", "0207080"),
            orbit_number=self.randrange(9),
            datatake_id=self.randrange(9),
            cloud_cover=self.one_of(1.005, 2.675, 0.125, -0.125),
            start_time_from_ascending_node=self.one_of(2.5, 3.5, -0.5),
            **self.footprint(),
        )

    def item(self):
        start = self.instant()
        row = dict(
            dataset=self.choice(DATASETS), file_month=self.choice(MONTHS)
        ) | self.with_nulls(
            id=f"P_{self.one_of('202401', '202403')}01T{self.randrange(300):06d}",
            collection=self.one_of(
                "sentinel-1-grd", "sentinel-1-raw", "sentinel-2-l2a", "plain"
            ),
            datetime=start,
            end_datetime=start + timedelta(hours=self.one_of(-1, 0, 0, 12)),
            published=start + timedelta(hours=self.one_of(-1, 0, 3, 24, 31 * 24, 900)),
            platform=self.one_of(
                "sentinel-1a", "sentinel-1a", "sentinel-1a", f"rare-{self.randrange(4)}"
            ),
            sat_absolute_orbit=self.randrange(2),
            sat_relative_orbit=self.randrange(2),
            sar_instrument_mode="IW",
            product_type="T",
            processing_version=self.one_of("9", "10"),
            grid_code=self.one_of("hot", f"tile-{self.randrange(30)}"),
            eo_cloud_cover=self.one_of(0.0, 5.0, 5.0, 10.0, 20.0, 80.0, 90.0),
            assets={
                "product": self.with_nulls(
                    href=self.one_of("s3://a", "s3://b"),
                    file_size=self.randrange(10**9),
                )
            },
            odata_found=self.random() < 0.8,
            **self.footprint(),
        )
        edge_case_bboxes = (
            b.make_bbox(0, None, 1, 1),
            b.make_bbox(2, 1, 1, 2),
            b.make_bbox(-400, -100, 400, 100),
        )
        return (
            row | {"bbox": self.choice(edge_case_bboxes)}
            if self.random() < 0.03
            else row
        )

    def search(self, search_id, items):
        x = self.randrange(-12, 12) / 2
        y = self.randrange(-8, 8) / 2
        start = self.instant()
        row = dict(
            search_id=search_id,
            kind=self.one_of("area", "point", "id"),
            dataset=self.choice(DATASETS),
        )
        return row | self.with_nulls(
            0.02,
            time_from=start,
            time_to=start + timedelta(days=self.one_of(-1, 20, 40, 40, 90_000)),
            **b.make_bbox(
                x, y, x + self.one_of(-1, 0, 0.5, 4, 8, 12), y + self.one_of(0.5, 4, 8)
            ),
            max_cloud=self.one_of(None, None, 20.0),
            lon=self.one_of(x, x, x, 180.0),
            lat=y,
            file_month=self.choice(MONTHS),
            item_id=self.one_of(
                self.choice(items)["id"], self.choice(items)["id"], "no date"
            ),
        )

    def tables(self):
        def sample_days(fraction):
            return [day for day in DAYS if self.random() < fraction]

        dump_keys = [self.key(*day) for day in sample_days(0.85) + sample_days(0.3)]
        landed_keys = [
            self.key(*day) for day in sample_days(0.8) + sample_days(0.3)
        ] + ["S1A/notes.txt"]
        items = [self.item() for _ in range(1200)]
        timestamps = ("2024-03-10T07:00:00.120", "2024-11-03T05:30:00.000", None)
        tags = [
            f"{platform}_{day}"
            + self.one_of("", "-tmp", *(f"_EO_catalogue_{g}" for g in GENERATION_DATES))
            for platform, day in sample_days(0.4) * 2
        ]
        return dict(
            catalogue_rows=b.dump(
                {
                    key: [self.line() for _ in range(self.randrange(1, 12))]
                    for key in dump_keys
                }
            ),
            landed_csv=[
                self.piece(piece_id, self.choice(landed_keys)) for piece_id in range(70)
            ],
            product_pages=[self.page(page_id) for page_id in range(25)],
            day_products=[
                self.stored(*day, generation, number)
                for day in sample_days(0.85)
                for generation in self.sample(GENERATION_DATES, self.one_of(1, 2))
                for number in self.sample(range(40), self.randrange(1, 16))
            ],
            id_snapshot=[
                dict(
                    platform=platform,
                    sensing_day=day,
                    name=self.name(),
                    modification_date=self.choice(timestamps),
                )
                for platform, day in sample_days(0.9) * 4
                + [("S1A", "20230101"), ("S1A", "20240101")]
            ],
            published_items=items + self.sample(items, 90),
            searches=[self.search(search_id, items) for search_id in range(200)],
            registry_tags=[
                dict(tag=tag, mission=mission)
                for tag in sorted(set(tags))
                for mission in ("one", "two")
            ],
            bucket_objects=[
                b.make_bucket_object(
                    dataset,
                    month,
                    self.one_of('"a"', "a", '"b"', None),
                    listing,
                    self.one_of(1023, 1280, 2**52),
                )
                for listing in ("previous", "current")
                for dataset in (
                    "sentinel-1-grd",
                    "sentinel-2-l2a",
                    "sentinel-2-gone",
                    "solo",
                    "old/solo",
                )
                for month in self.sample(
                    [*MONTHS, "2024-12", "2025-01", "2025-02"], self.randrange(1, 6)
                )
            ],
            upstream_collections=[
                dict(collection=name)
                | self.with_nulls(
                    0.4, title="Title", description="Text", license="open"
                )
                for name in (
                    "sentinel-1-grd",
                    "sentinel-1-slc-wv",
                    "sentinel-2-l2a",
                    "sentinel-3-sr-2-lan-hy-ntc",
                    "sentinel-5p-l2-no2-offl",
                )
            ],
        )
