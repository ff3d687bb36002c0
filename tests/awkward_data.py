"""Small input tables covering edge cases and bad data. All values, even corrupt text, are synthetic.

Timestamps cluster around the default windows and cutovers, a DST transition and year boundaries.
Numbers are multiples of 1/4, so ties are common and floating-point sums are order-independent.
"""

import random
from datetime import datetime, timedelta
from itertools import count, product
from pathlib import Path

from sunledger.schemas import DELIVERY_COLUMNS, DELIVERY_TIMES, OUTPUT_LABELS
from tests.support import NAN, write_tables

ANCHOR_TIMES = [
    datetime(2018, 1, 1, 3),
    datetime(2019, 1, 1),
    datetime(2020, 1, 1, 3),
    datetime(2022, 1, 1),
    datetime(2022, 3, 13, 2),
    datetime(2022, 8, 8, 8),
    datetime(2024, 1, 1),
]
OFFSETS = [-90, -60, -30, -15, 0, 30, 60, 150]
HORIZONS = [-30, 0, 20, 30, 60, 90, 120, 420, 450, 480, 510]
DELIVERED_MODELS = ["a", "A", "trial β", "x/y=1 %2B+*", "", "007"]
BAD_TIMES = [
    "NaT",
    "",
    "2022-02-30 00:00:00",
    "2022-01-01 24:00:00",
    " 2022-01-01 00:00:00",
]
BAD_TIMES += ["2022", "2022-01-01 00:00", "2022-01-01 00:00:00+0100"]
NUMBER_TEXTS = "1 -7e-05 +2.5 .5 3. 0.000234 0.00024 1E2 0.000245 12.25".split()
BAD_NUMBERS = ["", "nan", "inf", " 1", "1d", "0x10", "1e999", "--1", "1_0"]
HEADERS = [
    *[
        f"{prefix}{hours} Hour Forecast"
        for prefix in ("", "p10 ", "p90 ")
        for hours in (0, 0.5, 7)
    ],
    *[
        "7.0 Hour Forecast",
        "p10 7.25 Hour Forecast",
        "0.149 Hour Forecast",
        "007 Hour Forecast",
    ],
    *[
        "p90 x Hour Forecast",
        "P10 1 Hour Forecast",
        "1 Hour Forecast ",
        "p10x",
        "other",
        "",
    ],
]


def minutes(amount: int) -> timedelta:
    return timedelta(minutes=amount)


class EdgeCaseGenerator:
    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)
        self.ids = iter(self.random.sample(range(1, 100_000), 20_000))

    def some(self, items, fraction: float = 0.75) -> list:
        return [item for item in items if self.random.random() < fraction]

    def pick(self, *items):
        return self.random.choice(items)

    def value(self, scale: float = 1.0) -> float | None:
        finite_values = [self.random.randint(-2, 40) / 4 * scale for _ in range(9)]
        return self.pick(None, NAN, 0.0, *finite_values)

    def inits(self, fraction: float, anchors=ANCHOR_TIMES) -> list[datetime]:
        return self.some(
            [anchor + minutes(offset) for anchor in anchors for offset in OFFSETS],
            fraction,
        )

    def with_copies(self, rows: list[tuple]) -> list[tuple]:
        rows = rows + self.some(rows, 0.05)
        self.random.shuffle(rows)
        return rows

    def time_text(self, time: datetime) -> str:
        return self.pick(
            str(time),
            f"{time}+00:00",
            f"{time.isoformat()}Z",
            f"{time + minutes(60)}+01:00",
            f"{time - minutes(30)}-00:30",
            self.pick(*BAD_TIMES),
        )

    def number_text(self) -> str:
        return self.pick(*NUMBER_TEXTS, *self.some(BAD_NUMBERS, 0.4))

    def lines(self, header: list[str], rows: list[list[str]]) -> list[tuple[int, str]]:
        body = [
            self.pick(*[row] * 8, row[:2], [*row, "9", ""], [""], header)
            for row in rows
        ]
        numbered_lines = list(enumerate(",".join(fields) for fields in [header, *body]))
        return numbered_lines[self.pick(0, 0, 0, 0, 0, 1) :]

    def readings(self, region: int, times: list[datetime]) -> list[tuple]:
        return [
            (
                region,
                time,
                self.value(),
                self.value(4),
                self.value(8),
                time + minutes(delay),
            )
            for time in times
            for delay in self.pick([5], [5], [5, 900], [5, 900, 40_000])
        ]

    def national_readings(self) -> list[tuple]:
        offsets = [*range(-2970, 3000, 30), -15, 20]
        times = [
            anchor + minutes(offset) for anchor in ANCHOR_TIMES for offset in offsets
        ]
        return self.with_copies(self.readings(0, self.some(times, 0.9)))

    def region_readings(self) -> list[tuple]:
        offsets = sorted([*range(-120, 660, 30), -105, 20])
        times = [
            anchor + minutes(offset)
            for anchor in ANCHOR_TIMES[3:5]
            for offset in offsets
        ]
        first_times_by_region = {
            0: times[:3],
            1: times[:1],
            2: times[1:3],
            3: times[1:2],
            4: times[2:3],
            5: [],
        }
        rows = self.readings(9, times[:1]) + self.with_copies(self.readings(6, times))
        for region, first_times in first_times_by_region.items():
            rows += self.readings(region, first_times + self.some(times[3:]))
        rows += [(7, time, None, 0.0, 0.0, time) for time in times[:5]]
        return rows + [(8, time, 0.0, 0.0, 1.0, time) for time in times]

    def run_cells(self) -> list[tuple]:
        rows = []
        labels = [*OUTPUT_LABELS.values(), "forecast_mw "]
        for backtest, model in product(
            (1, 2, -300), ("intraday", "day_ahead", "Intraday")
        ):
            cells = self.some(list(product((0, 1, 2), labels, HORIZONS)), 0.8)
            for init in self.inits(0.1 if model == "Intraday" else 0.6) + self.inits(
                0.1
            ):
                run = (next(self.ids), backtest, model, init)
                is_all_nan = self.random.random() < 0.1
                rows += [
                    (
                        *run,
                        init + minutes(horizon),
                        region,
                        label,
                        NAN if is_all_nan else self.value(),
                    )
                    for region, label, horizon in self.some(cells, 0.6)
                ]
        return self.with_copies(rows)

    def cube_slabs(self) -> list[tuple]:
        rows = []
        labels = (b"forecast_mw", b"forecast_mw ", b"\xff\xfe", "é".encode(), b"")
        for backtest, region, label in product((1, 2, 3), (0, 1), labels):
            for init in self.inits(0.3) + (self.inits(0.8) if backtest == 3 else []):
                init_fields = self.pick(
                    (init, None), (None, init), (init, ANCHOR_TIMES[0]), (None, None)
                )
                horizons = self.some([*HORIZONS, None])
                values = [self.value() for _ in horizons]
                malformed = [
                    (None, values),
                    (horizons, None),
                    ([], []),
                    (horizons, [*values, 1.0]),
                ]
                arrays = self.pick(*[(horizons, values)] * 8, *malformed)
                rows.append(
                    (next(self.ids), backtest, *init_fields, region, label, *arrays)
                )
        return rows

    def model_forecasts(self) -> list[tuple]:
        rows = []
        models = ("intraday", "intraday_nosat", "day_ahead", "long_range", "hourly")
        for backtest, model in self.some(list(product((1, 2, 3, 4), models)), 0.9):
            horizons, scale = self.some(HORIZONS, 0.8), (
                2**-12 if model == "hourly" else 1
            )
            for init in self.inits(0.7) + self.inits(0.15):
                run = [
                    (h, *[self.value(scale) for _ in range(3)])
                    for h in self.some(horizons)
                ]
                duplicate_models = self.some(
                    ["intraday", "intraday_nosat"], 0.2 * (model == "intraday")
                )
                padded = [*run, (999, None, NAN, None)]
                for name, cells in [
                    (model, run),
                    *[(duplicate, padded) for duplicate in duplicate_models],
                ]:
                    run_id = next(self.ids)
                    rows += [(run_id, backtest, name, init, *cell) for cell in cells]
        return self.with_copies(rows)

    def shard_rows(self) -> list[tuple]:
        horizons_by_backtest = {
            1: [0, 1, 2, 7, 8],
            2: [0, 1, 3, 40, 41],
            3: [1, 2],
            4: [0, "01"],
            5: [99],
        }
        rows = []
        for backtest, horizons in horizons_by_backtest.items():
            inits = self.inits(0.7)
            for hours, year, infix in product(
                horizons, range(2017, 2024), ("", "_test")
            ):
                extension = self.pick(*[".csv"] * 5, ".csv.bak")
                file_name = f"Backtest{infix}_horizon_{hours}_year_{year}{extension}"
                line_numbers = count(1)
                for init in [None, *inits, *self.some(inits, 0.1)]:
                    values = [self.random.randint(-2, 40) / 2**14 for _ in range(3)]
                    values[self.pick(0, 1, 2)] = self.pick(*values * 9, None, NAN)
                    rows.append(
                        (backtest, file_name, next(line_numbers), init, *values)
                    )
        return rows

    def wide_lines(self) -> list[tuple]:
        rows = []
        for backtest, model in product(
            (1, 2, 3), ("hourly", "day_ahead", "trial β", "")
        ):
            columns = self.random.sample(HEADERS, 14)
            runs = [
                [self.time_text(init), *[self.number_text() for _ in columns]]
                for init in self.inits(0.4) + self.inits(0.3)
            ]
            rows += [
                (backtest, model, *line)
                for line in self.lines(["Init Time", *columns], runs)
            ]
        return rows

    def deliveries(self) -> list[tuple]:
        rows = [(9, "a", 1, None, None, ANCHOR_TIMES[3], None, None, None, 1.0)]
        for backtest in (1, 2, 3, 9):
            for model in self.random.sample(DELIVERED_MODELS[backtest == 9 :], 3):
                batches = [
                    (init, 1 + (init > ANCHOR_TIMES[3])) for init in self.inits(0.8)
                ]
                batches += [(init, 2) for init in self.inits(self.pick(0, 0, 0.1))]
                for (init, batch), horizon in product(
                    batches, [*HORIZONS, 1440, 2160, 2880, 2910]
                ):
                    end = init + minutes(horizon)
                    times = [init, end - minutes(self.pick(*[30] * 20, 60)), end]
                    times = [self.pick(*[time] * 30, None) for time in times]
                    for _ in range(self.pick(0, 1, 1, 2, 3)):
                        values = (
                            self.value(2),
                            self.value(0.5),
                            self.value(2),
                            self.value(),
                        )
                        rows.append((backtest, model, batch, *times, *values))
        return self.with_copies(rows)

    def delivery_lines(self) -> list[tuple]:
        rows = []
        file_names = (
            "a.csv",
            "a.csv.gz",
            "b.csv",
            "β.csv.gz",
            "a.csv.csv",
            "c.csv.gz.tmp",
        )
        for backtest, file_name in product(range(1, 7), file_names):
            columns = self.random.sample(
                [*DELIVERY_COLUMNS, "generation_mw", "Generation_mw"], 7
            )
            time_mask = [column in DELIVERY_TIMES for column in columns]
            body = [
                [
                    self.time_text(init) if is_time else self.number_text()
                    for is_time in time_mask
                ]
                for init in self.inits(0.3)
            ]
            rows += [(backtest, file_name, *line) for line in self.lines(columns, body)]
        return rows

    def model_releases(self) -> list[tuple]:
        return [
            ("a", "9", "one", "1.0", None, None),
            ("trial β", "10", "één", "2/3", "two", None),
            ("x/y=1 %2B+*", "9c", "one", "1.0+b", "two", "0.1"),
            ("", "8", "one", "0.9", None, "0.1"),
        ]


def write_edge_case_tables(output_dir: Path, seed: int = 0) -> str:
    """Write all input tables except the binary run files and return the directory path."""
    generator = EdgeCaseGenerator(seed)
    return write_tables(
        output_dir,
        national_readings=generator.national_readings(),
        region_readings=generator.region_readings(),
        run_cells=generator.run_cells(),
        cube_slabs=generator.cube_slabs(),
        model_forecasts=generator.model_forecasts(),
        shard_rows=generator.shard_rows(),
        wide_lines=generator.wide_lines(),
        deliveries=generator.deliveries(),
        delivery_lines=generator.delivery_lines(),
        model_releases=generator.model_releases(),
    )
