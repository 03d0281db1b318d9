"""Small input tables covering edge cases. All names, titles and records are synthetic."""

from __future__ import annotations

from random import Random

from reelward.functions.dates import MONTH_NAMES
from reelward.sources.schemas import SCHEMAS, column_range

NAN = float("nan")
_DATE_TEXTS = (
    *(
        "1950-06-15",
        "1990-12-01 08:30:00",
        "2016-02-29T23:59:59",
        "2030-01-01",
        "2018-03-02",
    ),
    *("2018-02-30", "15/06/1950", "2018-03-01 24:00:00", "2018-3-1", "ND", "", None),
)
_YEARS = (2017, 2018, 2017, 2018, 2021, 2022, 2021, 2022, 2019, None)


def make_edge_case_tables(seed: int = 1) -> dict[str, list]:
    """Generate rows for every input table, keyed by table name."""
    rng = Random(seed)
    return {
        "movies": _make_movies(rng),
        "ratings": _ratings(rng),
        "members": _make_members(rng),
        "discharges": _make_discharges(rng),
        "checkups": _make_checkups(rng),
        "discharge_feed": _make_feed(rng),
        "town_aliases": [("Altos", "Vega"), ("Vega", "Llano"), ("Peñón", "Llano")],
    }


def make_checkup(row_id: int, yr: int, **overrides: object) -> dict[str, object]:
    """Build a complete, valid checkup and apply overrides. `patient_id` defaults to `row_id`."""
    defaults_by_type = {"double": 50.0, "string": "No", "bigint": 1, "int": yr}
    row = {
        field.name: defaults_by_type[field.dataType.simpleString()]
        for field in SCHEMAS["checkups"]
    }
    return row | {"row_id": row_id, "patient_id": row_id} | overrides


def _make_movies(rng: Random) -> list[tuple]:
    titles = [
        "Twin (1999)",
        "Twin (1999)",
        'A "cut", C:\\reel (2004) ',
        "Span (1990-1994)",
    ]
    titles += [
        "夜 (1931)",
        "Both (1980) (1985)",
        " No year",
        "Wide (１９９９)",
        "",
        None,
    ]
    titles += ["Late (2020)"]
    genres = [
        "Drama",
        "Drama",
        "Drama|War",
        "War|Drama|Drama|",
        "drama| War",
        "(unlisted)",
    ]
    genres += ["", None, "Drama|War|drama| War|(unlisted)|Épico"]
    movie_ids = [-3, 0, *range(1, 37), 2**62]
    return [
        (movie_id, rng.choice(titles), rng.choice(genres)) for movie_id in movie_ids
    ]


def _ratings(rng: Random) -> list[tuple]:
    """Generate skewed ratings: one user and one movie each have about a third of the rows."""
    user_ids = [None, -7, 0, 2**61, *range(1, 41), *[99] * 22]
    movie_ids = [None, -3, 0, 2**62, *range(1, 34), 500, *[1] * 19]
    rating_values = [
        *(half_stars / 2 for half_stars in range(1, 11)),
        4.0,
        4.0,
        5.0,
        3.25,
        None,
        NAN,
        0.0,
        45.0,
    ]
    timestamps = [
        None,
        -1,
        -(2**62),
        -62_135_596_800,
        253_402_300_799,
        253_402_300_800,
        1_609_459_199,
    ]
    timestamps += range(1_609_459_200, 1_616_000_000, 999_999)
    rows = [
        tuple(map(rng.choice, (user_ids, movie_ids, rating_values, timestamps)))
        for _ in range(1_100)
    ]
    zero_variance_rows = [(50, movie_id, 3.0, 5) for movie_id in range(1, 12)]
    boundary_rows = [
        (user_id, movie_id, 2.0, 7)
        for movie_id, n in ((34, 10), (35, 11))
        for user_id in range(n)
    ]
    return rows + rows[:30] + zero_variance_rows + boundary_rows


def _make_records(
    rng: Random, n_rows: int, **column_values: tuple
) -> list[dict[str, object]]:
    """Generate skewed hospital records: one patient has about a third of the rows."""
    column_values = {
        "patient_id": (None, -1, *range(60), *[7] * 30),
        "yr": _YEARS,
        "month_name": (*MONTH_NAMES, "junio", "Sep", "MAYO ", None),
        **column_values,
    }
    row_ids = rng.sample(range(-5, 3 * n_rows), n_rows)
    return [
        {
            "row_id": row_id,
            **{name: rng.choice(values) for name, values in column_values.items()},
        }
        for row_id in row_ids
    ]


def _make_members(rng: Random) -> list[dict[str, object]]:
    return _make_records(
        rng,
        600,
        birth_date=_DATE_TEXTS,
        age=(
            None,
            NAN,
            0.0,
            0.9,
            -0.5,
            -2.0,
            5.9,
            6.0,
            13.0,
            28.0,
            29.0,
            59.9,
            60.0,
            85.0,
        ),
        sex=("F", "M", "f", "M ", "I", "", None),
        life_stage=("Vejez", "Adultez", "vejez", None),
        town=("Altos", "Vega", "Peñón", "vega", "Vega ", "", None),
    )


def _make_discharges(rng: Random) -> list[dict[str, object]]:
    common_diagnoses = [f"Mal {n}" for n in range(12)]
    return _make_records(
        rng,
        500,
        admitted_at=_DATE_TEXTS,
        discharged_at=_DATE_TEXTS,
        diagnosis=(*common_diagnoses, 'Mal "raro", leve', "mal 1", "Úlcera", "", None),
        specialty=("Cirugía", "Cirugia", "Interna", None),
        discharge_type=("Alta", "Fuga", "Sin información", "sin información", None),
        transfusion=("Sí", "No", None),
        death_code=(None, None, "", "X00"),
        bed_wait_hours=(None, NAN, -0.0, 0.0, 2.5),
    )


def _make_checkups(rng: Random) -> list[dict[str, object]]:
    measurements = dict.fromkeys(
        column_range("checkups", "weight", "tsh"), (0.0, 20.5, 41.0, 72.9)
    )
    question_columns = column_range("checkups", "bmi_class", "main_dx")
    answers = dict.fromkeys(question_columns, ("Sí", "No", "No", ""))
    edge_cases = [
        *({"weight": value} for value in (None, NAN, 200.0, 200.5)),
        *({"cigarettes": value} for value in (90.9, 91.0)),
        *({name: None} for name in ("filled_on", "visit_no", "notes")),
        {"glucose": 600.0, "tsh": 950.0},
        {"spo2": 100.5},
        {"care_setting": "Sin dato"},
    ]
    rows = []
    for record in _make_records(
        rng, 700, uric_acid=(None, None, NAN, 4.0), **measurements, **answers
    ):
        if record["yr"] in (2017, 2018):
            record |= {"cardio_risk": None, "pressure_risk": "ND"}
        overrides = rng.choice(edge_cases) if rng.random() < 0.3 else {}
        rows.append(make_checkup(**record | overrides))
    return rows


def _make_feed(rng: Random) -> list[tuple]:
    """Generate raw CSV feed lines, many of them deliberately malformed."""
    field_values = (
        ("7", "7", "8", '"9"', "900", "007", "", "x1", "1" * 19),
        ("2017", "2018", "2021", '"2022"', "2019", "21"),
        ("ENERO", "", '""'),
        ("2018-03-01", '"2018-03-01 10:00:00"', "2018-02-30", ""),
        ("2021-01-02T03:04:05", "ND"),
        (
            "Mal 1",
            " Mal 2 ",
            '"Mal ""raro"", leve"',
            "",
            "",
            'Mal "3"',
            '"abierto',
            "a,b",
        ),
        ("Alta", ""),
    )
    lines = [",".join(map(rng.choice, field_values)) for _ in range(200)] + [
        "",
        "7,2018",
        ",,,,,,",
    ]
    return [
        (3 * n, f"part{n // 50}.csv", n % 50 + 1, line) for n, line in enumerate(lines)
    ]
