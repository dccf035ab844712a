"""Generate a small, fully synthetic dataset with edge cases for every input table.

Economy 1 has ten years that span the pandemic. Economy 2 has only fallback rate feeds, a constant futures series
and a collinear control variable. Economy 3 has two months, and economy 4 has only rows with null dates.
"""

import datetime
import io
import json
import random

import pandas as pd
from pyspark.sql.types import DoubleType, StructType

from macroloom.plans.revisions.responses import CELL_COLUMNS
from macroloom.sources.tables import SCHEMAS
from tests.support import add_rows

NON_FINITE_VALUES = [None, float("nan"), float("inf"), float("-inf")]
INVALID_VALUES = [None, "", " ", ".", "NA", "#N/A", "NaN", "inf", "1e999", "1.5x"]
WORDS = [
    "lorem",
    "it's",
    "x-ray",
    "\\cite",
    "{a}",
    "<b>",
    "&amp;",
    '"',
    "é",
    "🙂",
    "\N{NBSP}",
    "\N{NEL}",
    "\n",
    "\\",
]
ACTION_KINDS = ["accept", "reject", "reset", "save", "send", "publish", "Accept", None]
BASE_TIMESTAMP = datetime.datetime(2025, 3, 9, 2, 30, 0, 999)


def make_stata_file(**variables):
    """Serialize the variables as a Stata dataset and return its bytes."""
    buffer = io.BytesIO()
    pd.DataFrame(variables).to_stata(buffer, write_index=False, version=114)
    return buffer.getvalue()


def stata_days(day):
    return (day - datetime.date(1960, 1, 1)).days


def write_tables(data_dir):
    """Write every input table to ``data_dir`` and return the directory path."""
    generator = _TableGenerator()
    for name in SCHEMAS:
        add_rows(data_dir, name, list(getattr(generator, name)()))
    return str(data_dir)


class _TableGenerator:
    def __init__(self):
        self.random = random.Random(7)
        self.schemas = {
            table: StructType.fromDDL(schema) for table, schema in SCHEMAS.items()
        }
        date_ranges = {1: (2014, 120), 2: (1991, 70), 3: (2025, 2)}
        self.months = [
            (economy, datetime.date(start_year + offset // 12, offset % 12 + 1, 1))
            for economy, (start_year, n_months) in date_ranges.items()
            for offset in range(n_months)
        ]
        self.events = [
            (economy, month.replace(day=day))
            for economy, month in self.months
            for day in self.random.choice([[15]] * 7 + [[], [3, 28]])
        ]

    def _maybe(self, value, edge_cases, probability=0.03):
        return (
            self.random.choice(edge_cases)
            if self.random.random() < probability
            else value
        )

    def _number(self, invalid_rate=0.03):
        return self._maybe(
            round(self.random.gauss(0, 0.3), 3), NON_FINITE_VALUES, invalid_rate
        )

    def _cell(self):
        value = self.random.choice([0, 0.05, self._number(0), self._number(0)])
        return self._maybe(
            self.random.choice(["{}", " {} ", "{:e}"]).format(value), INVALID_VALUES
        )

    def _doubles(self, table, invalid_rate=0.03):
        return {
            field.name: self._number(invalid_rate)
            for field in self.schemas[table]
            if field.dataType == DoubleType()
        }

    def _flag(self, default):
        return self._maybe(default, [None, 1 - default], 0.1)

    def _delivered(self, keys):
        """Return the keys, followed by late-arriving duplicates and one key with a null date."""
        return [*keys, *self.random.sample(keys, len(keys) // 10), (4, None)]

    def _text(self):
        return self._maybe(
            " ".join(self.random.choices(WORDS, k=self.random.choice([1, 4, 60]))),
            [None, ""],
            0.1,
        )

    def survey_responses(self):
        rows = [
            {
                **self._doubles("survey_responses"),
                **{column: self._cell() for column in CELL_COLUMNS},
                "economy_id": economy,
                "forecaster_id": self._maybe(self.random.randrange(12), [None]),
                "survey_year": self._maybe(month.year, [None]),
                "survey_quarter": self._maybe((month.month + 2) // 3, [None, 0, 5]),
                "received_at": BASE_TIMESTAMP,
            }
            for economy, month in self.months
            for _ in range(4)
        ]
        rows_with_ids = [
            {**row, "response_id": response_id} for response_id, row in enumerate(rows)
        ]
        return rows_with_ids + rows_with_ids[::9] + rows_with_ids[:1] * 30

    def consensus_forecasts(self):
        for economy, month in self._delivered(self.months):
            for series in ("bcff", "bcei", "combined"):
                ym = self._maybe(str(month)[:7], [None, ".-."])
                key_fields = {
                    "series": self._maybe(series, ["BCFF", "panel"]),
                    "ym": ym,
                }
                flags = {"possible": self._flag(1), "nzlb": self._flag(1)}
                yield {
                    **self._doubles("consensus_forecasts"),
                    "economy_id": economy,
                    **key_fields,
                    **flags,
                }

    def panel_gaps(self):
        for economy, month in self._delivered(self.months) * 4:
            yield {
                **self._doubles("panel_gaps", self._maybe(0.03, [0.8], 0.1)),
                "economy_id": economy,
                "idn": self._maybe(2**60 + self.random.randrange(9), [None]),
                "ym": self._maybe(
                    str(month)[:7], [None, "", "2020-13", " 2020-01", 'a,"b"\r\n\\']
                ),
                "bcff_time": self._flag(0),
            }

    def staff_forecasts(self):
        for economy, month in self._delivered(self.months):
            for sheet in ("gRGDP", "gPGDP", "UNEMP", "unemp"):
                vintage = self._maybe(
                    month and f"{month:%Y%m%d}", ["20200230", "nan", None], 0.01
                )
                forecasts = self._doubles("staff_forecasts", 0.01)
                yield {
                    **forecasts,
                    "economy_id": economy,
                    "sheet": sheet,
                    "gbdate": vintage,
                }

    def prepared_events(self):
        for economy, day in self._delivered(self.events):
            row = {
                **self._doubles("prepared_events", 0.01),
                "economy_id": economy,
                "event_date": day,
                "mps": None,
            }
            row.update(
                {
                    name: self._flag(1)
                    for name in ("main", "nzlb", "possible", "scheduled")
                }
            )
            row.update(unscheduled=self._flag(0), grgdpf0=None)
            if economy == 1:
                row.update(bs=None)
            if economy == 2:
                row.update(ed2=0.1, nfp_12m=row["nfp_surp"], tips5y=None)
            yield row

    def raw_events(self):
        value_columns = self.schemas["raw_events"].names[5:]
        for economy, day in self._delivered(self.events):
            date_variants = (
                [f"{day:%m/%d/%Y}", f"{day}", f" {day} 14:00:00", "2/30/2020", "TBD"]
                if day
                else [None]
            )
            row = {
                name: self._maybe(str(self._number(0)), INVALID_VALUES, 0.01)
                for name in value_columns
            }
            row["main"] = self._maybe("1", ["0", " 1.0 ", "1.9", "NA"], 0.1)
            row["date_text"] = self._maybe(
                day and f"{day.month}/{day.day}/{day.year}", date_variants
            )
            row.update(economy_id=economy, unscheduled=self._maybe("0", ["1", "."]))
            yield {**row, "ed2": "0.1"} if economy == 2 else row

    def futures_curve(self):
        for economy, day in self._delivered(self.events):
            for horizon in (
                "FF2",
                "ED2",
                "ED3",
                "ED4",
                "ED5",
                "ED6",
                "ED7",
                "ED8",
                "ed4",
            ):
                point = self._doubles("futures_curve", 0.003)
                yield {
                    **point,
                    "economy_id": economy,
                    "curve_date": day,
                    "horizon": horizon,
                }

    def macro_months(self):
        for economy, month in self._delivered(self.months[:110] + self.months[111:]):
            indexes = {
                name: 100 + self._number(0) for name in ("cpiaucsl", "pcepi", "indpro")
            }
            row = {
                **self._doubles("macro_months", 0.001),
                **indexes,
                "economy_id": economy,
                "daten": month,
            }
            yield {
                **row,
                "zlb": self._flag(0),
                "pcepi": self._maybe(row["pcepi"], [0.0, -999.0], 0.01),
            }

    def side_series(self):
        monthly_series = ["tffr", "y2", "ebp", "nfp_surp", "tr_skew", "pgdp", "unemp"]
        for names, keys in (
            (["brw", "ns", "gss_pc1", "gss_pc2"], self.events),
            (monthly_series, self.months),
        ):
            for name in names:
                for economy, day in self._delivered(keys):
                    release_date = day and day.replace(
                        year=day.year + 1, month=self.random.choice([1, 2]), day=1
                    )
                    dates = {
                        "obs_date": day,
                        "released_on": self._maybe(release_date, [None]),
                    }
                    yield {
                        "economy_id": economy,
                        "series": name,
                        **dates,
                        "obs_value": self._number(),
                    }

    def landed_files(self):
        for economy in (1, 2, 3):
            days = [
                day + datetime.timedelta(offset)
                for event_economy, day in self.events
                if event_economy == economy
                for offset in (-2, 0, 6)
            ]
            for batch_days, fetched_at in (
                (days, BASE_TIMESTAMP),
                (days[::5], BASE_TIMESTAMP.replace(year=2024)),
            ):
                for file in self._downloads(economy, batch_days):
                    yield {"economy_id": economy, "fetched_at": fetched_at, **file}
            meetings = (
                f"{day:%Y%m%d},{day:%Y%m}01"
                for event_economy, day in self.events
                if event_economy == economy
            )
            text = "\n".join(["FOMCdate,GBdate", *meetings, "20200101,NA"])
            yield {
                "economy_id": economy,
                "fetched_at": BASE_TIMESTAMP,
                "feed": "meeting_map",
                "file_text": text,
            }
        for feed in ("ffr_csv", "curve_web", "ffr_json", "ffr_dta", "notice"):
            for text in (None, "", "<html>503</html>"):
                content = (
                    {"file_bytes": text and text.encode()}
                    if feed == "ffr_dta"
                    else {"file_text": text}
                )
                yield {
                    "economy_id": 2,
                    "fetched_at": BASE_TIMESTAMP,
                    "feed": feed,
                    **content,
                }

    def _downloads(self, economy, days):
        def make_csv(header):
            rows = (
                [
                    str(day),
                    *(
                        self._cell() or ""
                        for _ in header.split("\n")[-1].split(",")[1:]
                    ),
                ]
                for day in days
            )
            return self.random.choice(["\n", "\r\n"]).join(
                [header, "", *map(",".join, rows), "total,1", str(days[0])]
            )

        rates = [
            {
                "type": self._maybe("EFFR", ["REPO"]),
                "effectiveDate": str(day),
                "percentRate": self._cell(),
            }
            for day in days
        ]
        yield {
            "feed": "ffr_json",
            "file_text": "\N{BOM}" + json.dumps({"refRates": rates[len(days) // 2 :]}),
        }
        observations = {
            "fomc": [*map(stata_days, days), None],
            "FFR": [None, *(self._number(0) for _ in days)],
        }
        yield {"feed": "ffr_dta", "file_bytes": make_stata_file(**observations)}
        yield {"feed": "bill_mirror", "file_text": make_csv("date,unit,close")}
        if economy < 3:
            yield {
                "feed": "curve_local",
                "file_text": make_csv("note\n2020-01-01,1,2\nDate,SVENY02,SVENY01"),
            }
        if economy == 1:
            yield {
                "feed": "ffr_csv",
                "file_text": make_csv("\N{BOM}observation_date, DFF"),
            }
            yield {"feed": "bill_csv", "file_text": make_csv("date,DGS3MO")}
            yield {"feed": "curve_web", "file_text": make_csv("Date,SVENY01,SVENY02")}

    def review_inbox(self):
        for run in (1, 2, 3, 4, 2):
            suggestions = [
                {
                    "id": self._maybe(f"s{self.random.randrange(12)}", [None], 0.2),
                    "category": self.random.choice(
                        ["grammar", "style", "content", "all", None]
                    ),
                    "status": self.random.choice(
                        ["pending", "accepted", "later", "", None]
                    ),
                    **{
                        name: self._text()
                        for name in ("original_text", "replacement_text", "rationale")
                    },
                    **{
                        name: self._text()
                        for name in ("context_before", "context_after")
                    },
                }
                for _ in range(12)
            ]
            payload = json.dumps(
                {
                    "run_id": f"run {run}",
                    "source_path": "paper.tex",
                    "suggestions": suggestions,
                }
            )
            yield {"pushed_at": BASE_TIMESTAMP, "payload": payload}
            empty_payload = json.dumps({"run_id": f"run {run}", "suggestions": []})
            for invalid_payload in (
                payload[:-2],
                payload + "}",
                f"[{payload}]",
                empty_payload,
            ):
                yield {"pushed_at": BASE_TIMESTAMP, "payload": invalid_payload}
        edge_case_runs = [
            {"run_id": 7, "suggestions": [{}]},
            {"run_id": "odd", "suggestions": [1, None]},
        ]
        for payload in (None, "", "{}", *map(json.dumps, edge_case_runs)):
            yield {"pushed_at": BASE_TIMESTAMP, "payload": payload}

    def review_actions(self):
        rows = [
            {
                "action_id": action_id,
                "run_id": f"run {self.random.choice([1, 2, 2, 3, 9])}",
                "suggestion_id": self._maybe(
                    f"s{self.random.randrange(14)}", [None], 0.1
                ),
                "action_kind": self.random.choice(ACTION_KINDS),
                "replacement_text": self._text(),
                "acted_at": BASE_TIMESTAMP
                + datetime.timedelta(seconds=self.random.randrange(20)),
            }
            for action_id in range(120)
        ]
        return rows + rows[::7]

    def documents(self):
        return [{"text": self._text()} for _ in range(30)]
