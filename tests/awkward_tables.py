"""Synthetic input tables dominated by edge cases.

Values are drawn from small pools, so ties, duplicates, nulls and boundary values occur in every
combination. The truncated and non-JSON page bodies are intentionally malformed.
"""

import json
import math
from datetime import timedelta
from pathlib import Path
from random import Random

from bytetally.schemas import COUNT_METRIC, SIZE_METRIC
from bytetally.sources import inputs
from tests import rows
from tests.rows import GIB, HOUR, NAN, ONE_DAY, parse_utc

PROJECTS = ["p1", "p2", "P1", "pé"]
BUCKETS = ["a", "b", "B", "\N{PACKAGE}", "\N{FULLWIDTH TILDE}"]
REGIONS = ["north1", "south1", "land"]
CLASSES = [
    "REGIONAL",
    "STANDARD",
    "NEARLINE",
    "COLDLINE",
    "ARCHIVE",
    "MULTI_REGIONAL",
    "archive",
]
EDGE_CASE_STRINGS = [None, "", " \t", "\N{EM SPACE}", "\N{NO-BREAK SPACE}", " a "]
SIZES = [0.0, 1.0, 1.0, 2.0, 3.0, 150.0]
EDGE_CASE_SIZES = [None, -0.0, -1.0, NAN, math.inf, 0.125 / GIB]
EXPORT_TIMES = [
    "2025-03-31",
    "2025-04-02 05:00",
    "2025-04-02 09:00",
    "2025-04-04",
    "2025-04-20",
]
MULTI_REGION_LOCATIONS = [
    "Land Multi-region",
    "- Multi-region",
    "A Dual-region",
    "LAND\tMulti-region Dual-region",
]
SKU_IDS = [f"S{number}" for number in range(25)]
# A daylight saving time transition falls on this day in the session time zone.
FEED_START = parse_utc("2025-03-08")


class EdgeCaseTables:
    def __init__(self, seed: int):
        self.random = Random(seed)

    def pick(self, normal_values, edge_values=(None,), odd_share=0.05):
        return self.random.choice(
            edge_values if self.random.random() < odd_share else normal_values
        )

    def some(self, factory, max_count: int) -> list:
        return [factory() for _ in range(self.random.randint(0, max_count))]

    def snapshot(self) -> dict:
        offset = self.random.choice(
            [
                timedelta(0),
                timedelta(milliseconds=120),
                ONE_DAY - timedelta(microseconds=1),
            ]
        )
        return rows.snapshot(
            self.pick(
                [
                    parse_utc("2025-03-29") + day * ONE_DAY + offset
                    for day in (0, 1, 2, 3, 4, 5, 6, 9, 20)
                ]
            ),
            self.pick(SIZES, EDGE_CASE_SIZES, 0.15),
            *(
                self.pick(values, EDGE_CASE_STRINGS)
                for values in (BUCKETS, PROJECTS, REGIONS, CLASSES)
            ),
        )

    def history(self) -> list[dict]:
        history = [self.snapshot() for _ in range(2_500)]
        for i in range(24):
            base_size = self.random.choice(SIZES)
            sizes = [
                self.pick([base_size], [None, None, None, 7.0], 0.01 * i)
                for _ in range(42)
            ]
            dimensions = {
                "region": self.random.choice(REGIONS),
                "storage_class": self.random.choice(CLASSES),
            }
            history += rows.make_daily_snapshots(
                "2025-03-20", sizes, bucket=f"long{i}", project="p1", **dimensions
            )
        first_day = parse_utc("2025-03-20")
        for i in range(40):
            size = 1_000.0 + i
            sizes = [self.pick([size], [size - 1], 0.1), size + 1][
                : self.pick([2], [1])
            ]
            history += rows.make_daily_snapshots(
                str(first_day.date()), sizes, bucket=f"moved{i}", project=f"m{i % 3}"
            )
            first_day += self.pick([1], [0, 4, 5], 0.15) * ONE_DAY
        return history + self.random.choices(history, k=300)

    def staged(self, history: list[dict]) -> list[dict]:
        records = [self.snapshot() for _ in range(100)] + self.random.sample(
            history, 60
        )
        return [
            rows.staged(self.random.choice(records), batch=self.random.randrange(150))
            for _ in range(700)
        ]

    def sku(self) -> dict:
        description_parts = (
            self.random.choice(
                [
                    "Standard",
                    "Nearline",
                    "Coldline",
                    "Archive",
                    "Archive Nearline",
                    "Legacy",
                ]
            ),
            self.pick(["Storage"], ["storage", "Storage Egress"], 0.1),
            self.pick(["Town"], MULTI_REGION_LOCATIONS, 0.3),
        )
        tiers = [
            (
                self.pick([0.0, 2.0, 2.0, 100.0]),
                self.pick([0.0, 0.25, 0.5, 1.0], odd_share=0.1),
            )
            for _ in range(self.random.randint(1, 3))
        ]
        return rows.sku(
            self.pick([" ".join(description_parts)]),
            self.pick(
                [self.some(lambda: self.pick(REGIONS[:2], [None, "global"], 0.2), 2)]
            ),
            self.pick([tiers]),
            self.pick(EXPORT_TIMES),
            self.pick(["Cloud Storage"], [None, "Compute"]),
            self.pick(["GIBIBYTE_MONTH"], [None, "COUNT"]),
            self.pick(SKU_IDS),
        )

    def pricing(self) -> list[dict]:
        non_storage_sku = rows.sku(
            "Cores", tiers=[], export="2025-04-03", service="Compute", sku_id="S1"
        )
        sku_without_tiers = rows.sku(
            "Standard Storage Town", tiers=[], export=EXPORT_TIMES[0], sku_id="S2"
        )
        return [self.sku() for _ in range(300)] + [non_storage_sku, sku_without_tiers]

    def feed_time(self):
        return (
            FEED_START
            + self.random.randrange(5) * ONE_DAY
            + self.random.choice([0, 2, 2, 6, 23]) * HOUR
        )

    def point(self) -> dict | None:
        gib = self.pick(SIZES, EDGE_CASE_SIZES, 0.1)
        nanos = self.random.choice(
            [None, 0, 0, 0, 1, 999, 1_000, 999_999_999, 1_000_000_000]
        )
        timestamp = self.feed_time() - self.pick([0], [1], 0.2) * timedelta(seconds=1)
        point = rows.point(
            self.pick([timestamp]),
            gib and gib * GIB,
            nanos,
            self.pick([0, 1, 7], [None, -1], 0.2),
        )
        return self.pick([point])

    def labels(self, odd_share: float) -> dict:
        value_pools = (
            BUCKETS[:3],
            PROJECTS[:2],
            REGIONS[:2],
            CLASSES[:2],
            ["live", "noncurrent"],
        )
        metric = self.pick([SIZE_METRIC, SIZE_METRIC, COUNT_METRIC])
        label_structs = rows.labels(
            *(self.pick(pool, EDGE_CASE_STRINGS, odd_share) for pool in value_pools),
            metric,
        )
        for struct in label_structs.values():
            entries = self.random.sample(
                list(struct["labels"].items()), len(struct["labels"])
            )
            struct["labels"] = self.pick([dict(entries)], [None, {}, dict(entries[1:])])
        return {
            name: self.pick([struct], odd_share=0.02)
            for name, struct in label_structs.items()
        }

    def time_series(self) -> dict:
        return self.labels(odd_share=0.02) | {
            "points": self.pick([self.some(self.point, 12)])
        }

    def poll(self) -> tuple:
        as_of = self.feed_time() + self.pick([0], [999_999], 0.3) * timedelta(
            microseconds=1
        )
        return as_of, self.random.choice(PROJECTS)

    def series(self) -> dict:
        as_of, project = self.poll()
        return rows.series(as_of, None, project) | self.time_series()

    def page(self) -> dict:
        tokens = [None, None, "", "t1", "t2"]
        series_list = self.some(self.time_series, 4)
        fields = {
            "time_series": series_list,
            "next_page_token": self.random.choice(tokens),
            "undocumented": 1,
        }
        body = json.dumps(
            {
                name: value
                for name, value in fields.items()
                if self.random.random() < 0.9
            }
        )
        body = body.replace("NaN", "4").replace("Infinity", "5")
        malformed_bodies = [
            None,
            "",
            "null",
            "<html>",
            body[:-1],
            body + "}",
            body + body,
            f"[{body}]",
        ]
        return rows.page(
            self.pick([body], malformed_bodies, 0.1),
            *self.poll(),
            self.random.choice(tokens),
        )

    def delivery(self) -> dict:
        return rows.delivery(
            self.point(), self.feed_time() + self.random.choice([0, 1]) * HOUR
        ) | self.labels(0.03)

    def attempt(self) -> dict:
        scheduled_at = (
            self.feed_time() + self.pick([0], [23, 28, 52, 90], 0.4) * ONE_DAY
        )
        return rows.attempt(
            scheduled_at,
            self.random.choice([0, 1, None]),
            self.random.choice([*PROJECTS[:2], "m0", "unknown"]),
            self.random.randrange(2),
            scheduled_at + self.random.choice([0, 0, 4]) * HOUR,
            self.random.choice([None, "timeout after 30 s", "quota\nexceeded"]),
        )

    def bill_line(self) -> dict:
        return rows.bill_line(
            self.random.choice(["2025-02-28", "2025-04-01", "2025-04-30"]),
            self.random.choice([-20.0, 0.0, 20.0, 20.0]),
            self.pick(PROJECTS, [None, "", "m0", "other"], 0.1),
            self.pick(BUCKETS, odd_share=0.3),
            self.pick(SKU_IDS, ["unlisted"], 0.2),
            self.pick(["GIBIBYTE_MONTH"], ["COUNT"], 0.2),
            self.random.choice(
                ["2025-03-03 23:59:59.999999", "2025-03-04", "2025-04-04", "2025-05-03"]
            ),
        )

    def budget(self) -> dict:
        return rows.budget(
            self.pick([0.0, 7.77, 77.7, 777.7], [None, -1.0, NAN, math.inf], 0.2),
            self.random.choice(
                [
                    "2025-02-01",
                    "2025-03-31 23:59:59",
                    "2025-04-03",
                    "2025-04-03 12:00",
                    "2025-05-02",
                ]
            ),
            self.random.choice(["2025-03-01", "2025-04-01"]),
            self.pick(PROJECTS),
        )

    def activity(self, history: list[dict]) -> dict:
        activity_date = self.random.choice(
            ["2025-03-31", "2025-04-01", "2025-04-30", "2025-05-01"]
        )
        metrics = (self.pick([0, 3, 30, 100], [None, -1], 0.2) for _ in range(4))
        snapshot = self.random.choice(
            [row for row in history if row["observed_at"] == parse_utc("2025-04-29")]
        )
        return rows.activity(activity_date, *metrics) | snapshot

    def with_copies(self, records: list[dict]) -> list[dict]:
        return records + self.random.choices(records, k=len(records) // 5)

    def write(self, data_dir: Path) -> None:
        """Write all input tables to ``data_dir``."""
        history = self.history()
        rows.append_input_rows(data_dir, inputs.HISTORY, history)
        rows.append_input_rows(data_dir, inputs.STAGED, self.staged(history))
        rows.append_input_rows(
            data_dir, inputs.PRICING, self.with_copies(self.pricing())
        )
        rows.append_input_rows(
            data_dir, inputs.POLLED_SERIES, [self.series() for _ in range(900)]
        )
        rows.append_input_rows(
            data_dir, inputs.PAGES, self.with_copies([self.page() for _ in range(300)])
        )
        rows.append_input_rows(
            data_dir, inputs.POINTS, [self.delivery() for _ in range(2_500)]
        )
        rows.append_input_rows(
            data_dir, inputs.ATTEMPTS, [self.attempt() for _ in range(400)]
        )
        rows.append_input_rows(
            data_dir,
            inputs.BILL,
            self.with_copies([self.bill_line() for _ in range(200)]),
        )
        rows.append_input_rows(
            data_dir, inputs.BUDGETS, [self.budget() for _ in range(60)]
        )
        rows.append_input_rows(
            data_dir,
            inputs.ACTIVITY,
            self.with_copies([self.activity(history) for _ in range(150)]),
        )
