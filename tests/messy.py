"""Generate a small synthetic market dataset with key collisions, duplicates and nulls.

The raw files are deliberately corrupted.
"""

import random
import warnings
from datetime import UTC, date, datetime, timedelta
from pathlib import Path
from zipfile import ZIP_DEFLATED, ZIP_STORED

import pyarrow.parquet as pq

from quotelake.schema import (
    ACTION_SCHEMA,
    FILE_SCHEMA,
    QUOTE_SCHEMA,
    REQUEST_SCHEMA,
    SEARCH_SCHEMA,
    UPDATE_SCHEMA,
)
from tests.builders import (
    NOON,
    make_archive,
    make_arrow_table,
    notice,
    make_quote,
    format_record,
    make_text_file,
    update,
)

SCHEMAS = {
    "quotes": QUOTE_SCHEMA,
    "quote_updates": UPDATE_SCHEMA,
    "quote_requests": REQUEST_SCHEMA,
    "asset_searches": SEARCH_SCHEMA,
    "raw_archives": FILE_SCHEMA,
    "raw_texts": FILE_SCHEMA,
    "corporate_actions": ACTION_SCHEMA,
}

# Maps each ISIN to the tickers and names it is quoted under.
INSTRUMENTS = {
    "QMZORVACNOR2": (
        ["ZORV3", "ZORV3F", "ZORVA500", "ZORVM501"],
        ["ZORVAQ MINER", "ZORVE FM"],
    ),
    "QMFERQACNPR2": (
        ["FERQ4", "FERQ4F", "FERQ.X", "FERQ3"],
        ["AÇO FERQUIM", "aço ferquim"],
    ),
    "qmferqacnpr2": (["FERQ5", "ferq4"], ["FERQUIM N.V."]),
    "QMBEBQACNOR8": (["BEBQ3", "NUVQ3", "NUVQ3\n"], ["CIA BEBIQUA", "NUVEQ S/A"]),
    "QMLUMQACNPR1": (
        ["LUMQ4", "LUMQ1", "LUMQ13", "BEBQ3"],
        ["BANCO LUMIQ", "BANCO | LUM"],
    ),
    "QMTIVXCDAM16": (
        ["TIVX11", "TIVX-DB21", "LUMQ4 | ZZ"],
        ["TIVEX", "A LONGER NAME THAN FITS"],
    ),
    "QMQ7XAACNOR1": (["Q7XA3", "Q7XAB100", "F", ""], ["BANCO SETE", "NA", ""]),
    "": ([" ZORV3", "ZOR", "-", "TIVX11"], ["(ODD)", " "]),
}
TICKERS = sorted({ticker for tickers, _ in INSTRUMENTS.values() for ticker in tickers})
START_DATES = ("2021-12-28", "2022-12-27", "2023-01-02", "2023-02-27", "2023-05-28")
DATES = [
    date.fromisoformat(start) + timedelta(days)
    for start in START_DATES
    for days in range(6)
]
ENTITIES = [
    "zorvaq",
    "banco",
    "BANCO SETE",
    "Nuveq",
    "aço",
    "qmtivxcdam16",
    "nobody",
    "",
    " | ",
]


def write_tables(folder: Path, tables: dict[str, list[dict]]) -> str:
    """Write all input tables as Parquet. Tables that are not provided are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def generate_messy_tables(seed: int = 1) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    quotes = [_generate_quote(rng) for _ in range(3000)]
    updates = [
        update(n, 700 * rng.randrange(90), _generate_quote(rng)) for n in range(900)
    ]
    return {
        "quotes": quotes + rng.choices(quotes, k=300) + [make_quote(tipreg=None)] * 2,
        "quote_updates": updates + rng.choices(updates, k=100),
        "quote_requests": [_generate_request(rng, n) for n in range(500)],
        "asset_searches": [
            {"search_id": n, "searched_at": NOON, "term": _generate_search_term(rng)}
            for n in range(900)
        ],
        "raw_texts": _files(rng, _generate_text_files(rng, quotes)),
        "raw_archives": _files(rng, _generate_archives(rng, quotes)),
        "corporate_actions": [_generate_notice(rng, n) for n in range(120)] * 2,
    }


def _generate_quote(rng: random.Random) -> dict:
    isin = rng.choice(list(INSTRUMENTS))
    tickers, names = INSTRUMENTS[isin]
    close = rng.choice([1, 1.5, 2, 3, 4.5, 6, 0, 99_999_999_990])
    row = make_quote(
        data_pregao=rng.choice(DATES),
        codbdi=rng.choice([2, 2, 96, 12, 54, 56, 78, 13]),
        codneg=rng.choice([tickers[0]] * 3 + tickers),
        tpmerc=rng.choice([10] * 8 + [20, 20, 70, 80, 12, 17, 21]),
        nomres=rng.choice(names),
        especi=rng.choice(
            ["ON      NM", "PN      N1", "pna", "DRN", "dr3", "ACÕES ON", "AÇÕES"]
        ),
        prazot=rng.choice([None, None, 30]),
        premin=close - rng.choice([0, 0, 0.5, 0.5, -1]),
        premax=close + rng.choice([0, 1]),
        preult=close,
        **{
            name: close + rng.choice([0, 1])
            for name in ("preabe", "premed", "preofc", "preofv")
        },
        totneg=rng.choice([0, 1, 50, 99_999]),
        quatot=rng.choice([-1, 100, 10**18 - 1]),
        voltot=rng.choice([0, -5, 100, 100, 250.5, "9999999999999999.99"]),
        preexe=rng.choice([0, 2, 3]),
        datven=rng.choice(
            [None, "2023-01-02", "2023-07-01", "2023-12-31", "2024-01-01"]
        ),
        fatcot=rng.choice([1] * 8 + [1000, 0]),
        codisi=isin,
        dismes=rng.choice([100] * 8 + [101]),
    )
    return {name: None if rng.random() < 0.03 else value for name, value in row.items()}


def _generate_notice(rng: random.Random, action_id: int) -> dict:
    kind = rng.choice(["split", "dividend", "interest", "SPLIT", "meeting", None])
    ex_date = rng.choice(
        [*DATES[::3], date(2020, 1, 1), date(2022, 6, 1), date(2030, 1, 1), None]
    )
    ratio, cash = rng.choices([None, 0, -2, "0.1", "0.5", 2, 10**9], k=2)
    return notice(
        action_id, rng.choice([*INSTRUMENTS, None]), ex_date, kind, ratio, cash
    )


def _generate_request(rng: random.Random, request_id: int) -> dict:
    def sample_values(*values):
        return rng.choices(values, k=rng.choice([0, 1, 1, 2, 2, 5]))

    def maybe_include(value):
        return [value] if rng.random() < 0.1 else []

    arguments = {
        "tickers": sample_values(*TICKERS, "zorv3", "Lumq4", None),
        "entity": rng.choice(ENTITIES),
        "asset_class": rng.choice(
            ["equity", "Options", "options", "FII", "bdr", "", "equity "]
        ),
        "ticker_root": rng.choice(["zorv", "Z", "ZOR", "ZORVA5", "LUMQ", ""]),
        "isins": sample_values(*INSTRUMENTS, None),
        "bdi": sample_values("2", "lote padrão", " +96 ", "LEILão DE AÇÕES", "13")
        + maybe_include(None),
        "market": sample_values("vista", "010", "70", "Leilão", "-1")
        + maybe_include("1234567890"),
        "specification": sample_values("PN", "^on ", "N1|NM$", "acões", "")
        + maybe_include("(PN")
        + maybe_include(None),
        "expiry_min": date(2023, 7, 1),
        "expiry_max": date(2023, 12, 31),
        "wanted_columns": sample_values("preult", "VOLTOT")
        + maybe_include("price")
        + maybe_include(None),
    }
    names = rng.sample(
        [*arguments, "tickers", "entity", "asset_class"], rng.randint(0, 4)
    )
    dates = {
        name: rng.choice([None] * 15 + DATES) for name in ("start_date", "end_date")
    }
    selected_args = {name: arguments[name] for name in names}
    return {"request_id": request_id, "requested_at": NOON, **dates, **selected_args}


def _generate_search_term(rng: random.Random) -> str | None:
    """Return a term such as a misspelled name or a history substring, often spanning separators."""
    isin = rng.choice(list(INSTRUMENTS))
    tickers, names = INSTRUMENTS[isin]
    history = " | ".join(sorted(rng.choice([tickers, names])))
    start = rng.choice([0, rng.randrange(len(history))])
    misspelled = rng.choice(names)
    for _ in range(rng.randint(1, 3)):
        pos = rng.randint(0, len(misspelled))
        misspelled = (
            misspelled[:pos]
            + rng.choice(["", "X", "É", "🙂"])
            + misspelled[pos + rng.randint(0, 1) :]
        )
    substring = history[start : start + rng.randint(1, 30)]
    return rng.choice(
        [
            substring,
            substring.lower(),
            history,
            misspelled,
            misspelled,
            isin,
            *tickers[:1],
            None,
        ]
    )


def _generate_text_file(rng: random.Random, quotes: list[dict]) -> bytes:
    serializable_quotes = [
        row
        for row in quotes
        if "\n" not in (row["codneg"] or "") and len(row["nomres"] or "") < 13
    ]
    lines = []
    for row in rng.choices(serializable_quotes, k=rng.choice([0, 1, 40])):
        line = format_record(row)
        for _ in range(rng.choice([0, 0, 1, 12])):
            pos = rng.randrange(len(line))
            line = (
                line[:pos]
                + rng.choice(" \t\xa0\x85\x00\x1c\x7f+-.,e²É9")
                + line[pos + 1 :]
            )
        lines.append(
            rng.choice(
                [line] * 6 + [line[: rng.randrange(245)], line * 2, "", " \t\xa0"]
            )
        )
    content = make_text_file(lines, rng.choice(["\n", "\r\n", "\r"]))
    malformed_variants = [content.rstrip(), content + b"\n", content[9:], content[:-22]]
    return rng.choice([content] * 3 + malformed_variants)


def _generate_text_files(rng: random.Random, quotes: list[dict]) -> dict[str, bytes]:
    names = [
        f"day{n}.{rng.choice(['TXT', 'TXT', 'txt', 'TXT.bak'])}" for n in range(24)
    ]
    edge_cases = {
        "empty.txt": b"",
        "blank.txt": b"\r\n",
        "one.txt": b"01",
        "two.txt": b"00\n99",
    }
    return {
        name: _generate_text_file(rng, quotes)
        for name in [*names, "cópia 1+1 100%.Txt"]
    } | edge_cases


def _generate_archives(rng: random.Random, quotes: list[dict]) -> dict[str, bytes]:
    files = {
        "empty.zip": b"",
        "bare.zip": make_archive(),
        "folder.zip": make_archive(("only/", b"")),
    }
    for archive_no in range(20):
        names = [
            f"{rng.choice(['', '', 'a/', 'b/c/'])}day{rng.randrange(9)}{rng.choice(['', '.txt'])}"
            for _ in range(rng.randint(1, 4))
        ]
        with warnings.catch_warnings(action="ignore"):
            members = (
                (name, _generate_text_file(rng, quotes))
                for name in names + names[:1] * (archive_no % 2)
            )
            content = make_archive(
                *members, method=rng.choice([ZIP_STORED, ZIP_DEFLATED])
            )
        pos = rng.randrange(len(content))
        corrupted = content[:pos] + bytes([content[pos] ^ 0xFF]) + content[pos + 1 :]
        name = (
            f"batch{archive_no}.{rng.choice(['zip', 'ZIP', 'Zip', 'zip', 'zip.tmp'])}"
        )
        files[name] = rng.choice(
            [content, content, content, corrupted, corrupted, content[:pos]]
        )
    return files


def _files(rng: random.Random, files: dict[str, bytes]) -> list[dict]:
    base_time = datetime(2020, 8, 1, tzinfo=UTC)
    return [
        {
            "file_name": name,
            "modified_at": base_time + timedelta(hours=rng.randint(-5, 5)),
            "file_bytes": content,
        }
        for name, content in files.items()
    ]
