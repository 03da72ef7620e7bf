"""Tests for the Market query API, using a published dataset of fictional companies."""

from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from quotelake import InvalidQueryError, Lake, Market, MissingTableError
from quotelake.jobs.publish import (
    publish,
    write_code_tables,
    write_dimensions,
    write_master,
)
from quotelake.operators import quote_query
from quotelake.operators.master import format_master_listing
from quotelake.plans.assets import find_assets
from quotelake.plans.quotes import portfolio_quotes
from tests.builders import make_dataframe, make_quote
from tests.comparison import to_multiset, get_physical_plan

FIELDS = (
    "data_pregao",
    "codbdi",
    "codneg",
    "tpmerc",
    "nomres",
    "especi",
    "datven",
    "codisi",
)
ROWS = {
    1: ("2023-01-02", 2, "HOLD4", 10, "HOLDINVEST", "PN N1", None, "QMTEST01"),
    2: ("2023-01-05", 2, "WATT11", 10, "WATTLINHAS", "UNT N2", None, "QMTEST02"),
    3: ("2023-01-06", 2, "SEGU3", 10, "SEGURAVIDA", "ON NM", None, "QMTEST03"),
    4: ("2023-03-01", 2, "FORJ3", 10, "AÇO FORJAL", "ON N1", None, "QMTEST04"),
    5: ("2023-03-01", 2, "FORJ4", 10, "AÇO FORJAL", "PN N1", None, "QMTEST05"),
    6: ("2023-03-01", 96, "FORJ4F", 20, "AÇO FORJAL", "PN N1", None, "QMTEST05"),
    7: ("2023-03-02", 2, "CLAR5", 10, "CLARALUZ", "PNA", None, "QMTEST06"),
    8: ("2013-11-01", 2, "SUCO3", 10, "CIA SUCOS", "ON", None, "QMTEST07"),
    9: ("2023-04-03", 2, "REFR3", 10, "REFRESCA S/A", "ON", None, "QMTEST07"),
    10: ("2023-04-03", 96, "REFR3F", 20, "REFRESCA S/A", "ON", None, "QMTEST07"),
    11: ("2023-05-02", 2, "PERA34", 10, "PERATECH", "DRN", None, "QMTEST08"),
    12: ("2023-05-02", 12, "GALP11", 10, "FII GALPÕES", "CI", None, "QMTEST09"),
    13: ("2023-06-01", 2, "MINA3", 10, "MINAFUNDA", "ON NM", None, "QMTEST10"),
    14: (
        "2023-06-01",
        78,
        "MINAG700",
        70,
        "MINAFUNDA",
        "ON NM",
        "2023-07-01",
        "QMTEST10",
    ),
    15: (
        "2023-06-01",
        82,
        "MINAX650",
        80,
        "MINAFUNDA",
        "ON NM",
        "2023-12-31",
        "QMTEST10",
    ),
    16: (
        "2023-06-01",
        78,
        "MINAA800",
        70,
        "MINAFUNDA",
        "ON NM",
        "2024-01-19",
        "QMTEST10",
    ),
    17: ("2023-06-02", 2, "Q7XA3", 10, "PREGOEIRA", "ON NM", None, "QMTEST11"),
    18: ("2023-06-02", 2, "OLEO4", 10, "OLEOMAR", "PN N2", None, "QMTEST12"),
    19: ("2023-06-05", 50, "LEIL3", 17, "LEILOADA", "ACÕES", None, "QMTEST13"),
    20: ("2023-06-05", 54, "SEMI3", 17, "SEM ISIN", None, None, None),
    21: (None, 2, "NULA3", 10, None, "ON", None, "QMTEST14"),
    22: ("2010-01-04", 2, "OLEO4", 10, "OUTRA CIA", "ON", None, "QMTEST15"),
}
QUOTES = [
    make_quote(totneg=number, **dict(zip(FIELDS, row))) for number, row in ROWS.items()
]


@pytest.fixture(scope="module")
def market(spark, tmp_path_factory):
    lake = Lake(spark, str(tmp_path_factory.mktemp("market") / "odd [name] 100%"))
    publish(
        lake, make_dataframe(spark, QUOTES[:3] + [make_quote(data_pregao="1999-01-04")])
    )
    publish(lake, make_dataframe(spark, QUOTES))
    return Market.open(spark, lake.root)


def get_matching_row_numbers(market, /, **arguments):
    return [
        row.totneg for row in market.get_quotes(columns="TOTNEG", **arguments).collect()
    ]


def test_publish_overwrites_quotes_and_preserves_values(market):
    assert to_multiset(market.quotes.drop("session_month")) == to_multiset(QUOTES)


@pytest.mark.parametrize(
    ("arguments", "expected"),
    [
        (dict(tickers=("hold4", "WATT11", "Segu3"), end_date="2023-01-05"), [1, 2]),
        (dict(tickers=["FORJ3", "FORJ4"], specification="PN"), [5]),
        (
            dict(
                tickers="OLEO4",
                start_date=date(1980, 1, 1),
                end_date=datetime(1980, 1, 31),
            ),
            [],
        ),
        (dict(tickers="NULA3"), [21]),
        (dict(tickers="NULA3", end_date="2030-01-01"), []),
        (dict(tickers=[]), []),
        (dict(isins="QMTEST07"), [9, 10, 8]),
        (dict(isins="qmtest07"), []),
        (dict(entity="refresca"), [9, 8]),
        (dict(entity="REFRESCA", start_date="2023-04-03"), [9]),
        (dict(entity="OLEOMAR"), [22, 18]),
        (dict(entity="OLEOMAR", tickers="HOLD4"), [1]),
        (dict(entity="PERATECH", asset_class="equity"), [11]),
        (dict(entity="Nobody Inc"), []),
        (dict(entity="MINAFUNDA", asset_class="Options"), [16, 14, 15]),
        (dict(entity="MINAFUNDA", asset_class="options", tickers="minag700"), [14]),
        (dict(entity="PREGOEIRA", asset_class="options"), []),
        (dict(entity="PREGOEIRA", asset_class="options", ticker_root="MINAX"), [15]),
        (dict(entity="Nobody Inc", asset_class="options", ticker_root="MINA"), []),
        (
            dict(ticker_root="mina", expiry_min="2023-07-01", expiry_max="2023-12-31"),
            [14, 15],
        ),
        (dict(asset_class="bdr", start_date="2023-05-01", end_date="2023-05-31"), [11]),
        (dict(asset_class="equity", specification="pn"), [7, 5, 6, 1, 18]),
        (dict(asset_class="fii", specification=[]), [12]),
        (dict(asset_class="fii", bdi=2), []),
        (dict(bdi="leilão de ações"), [20]),
        (dict(market=["Leilão", "020"], specification=["^acões$", "N1"]), [6, 19]),
    ],
    ids=str,
)
def test_selects_rows_in_order(market, arguments, expected):
    assert get_matching_row_numbers(market, **arguments) == expected


def test_entity_filter_uses_semi_join_above_pushdown_limit(market, monkeypatch):
    monkeypatch.setattr(quote_query, "MAX_PUSHED_TICKERS", 1)
    assert get_matching_row_numbers(market, entity="refresca") == [9, 8]
    assert "LeftSemi" in get_physical_plan(market.get_quotes(entity="refresca"))


@pytest.mark.parametrize(
    ("arguments", "extra"),
    [
        (
            dict(entity="nobody"),
            ["preabe", "premax", "premin", "preult", "voltot", "quatot"],
        ),
        (dict(tickers="X", columns=[]), []),
        (dict(tickers="X", columns=["VOLTOT", "codneg", "voltot"]), ["voltot"]),
        (dict(tickers="X", columns=[], specification="ON"), ["especi"]),
        (dict(ticker_root="X", columns=["especi", "datven"]), ["especi", "datven"]),
        (dict(asset_class="BDR", columns="nomres"), ["nomres", "especi"]),
    ],
    ids=str,
)
def test_output_columns(market, arguments, extra):
    assert market.get_quotes(**arguments).columns == [
        "data_pregao",
        "codneg",
        "codisi",
        *extra,
    ]


@pytest.mark.parametrize(
    "arguments",
    [
        {},
        dict(start_date="2023-01-01", specification="PN", entity="", tickers=None),
        dict(asset_class="crypto"),
        dict(bdi="LOTE PADRAO"),
        dict(market=["VISTA", None]),
        dict(tickers="X", columns=["price"]),
        dict(tickers="X", specification=["ON", "(PN"]),
        dict(tickers="X", start_date="yesterday"),
    ],
    ids=str,
)
def test_rejects_invalid_queries(market, arguments):
    with pytest.raises(InvalidQueryError):
        market.get_quotes(**arguments)


def test_rejects_unknown_argument(market):
    with pytest.raises(TypeError, match="ticket"):
        market.get_quotes(ticket="HOLD4")


def test_filters_are_pushed_down_to_parquet_scan(market):
    result_df = market.get_quotes(
        entity="refresca", start_date="2023-04-03", columns=["preult"]
    )
    plan = get_physical_plan(result_df)
    assert "(session_month >= 202304)" in plan
    assert "GreaterThanOrEqual(data_pregao,2023-04-03)" in plan
    assert "In(codneg, [REFR3,SUCO3])" in plan
    assert (
        "struct<data_pregao:date,codneg:string,preult:decimal(13,2),codisi:string>"
        in plan
    )


def test_security_master_handles_ties_renames_and_nulls(market):
    listing = format_master_listing(market.master).collect()
    master_by_isin = {row.codisi: row[1:] for row in listing}
    assert listing == sorted(listing, key=lambda row: (row.ultimo_ticker, row.codisi))
    assert len(master_by_isin) == 15
    assert master_by_isin["QMTEST05"] == (
        "FORJ4",
        "AÇO FORJAL",
        "PN N1",
        "FORJ4 | FORJ4F",
        "AÇO FORJAL",
    )
    assert master_by_isin["QMTEST07"][3:] == (
        "REFR3 | REFR3F | SUCO3",
        "CIA SUCOS | REFRESCA S/A",
    )
    assert master_by_isin["QMTEST14"] == ("NULA3", None, "ON", "NULA3", "")


def test_find_assets(market):
    matches_df = market.find_assets(
        "aço", "suco3", "qmtest06", "FORJ", "MIN.3", "(", r"\E(", "aço"
    )
    assert to_multiset(matches_df.select("term", "codisi")) == to_multiset(
        [
            ("aço", "QMTEST04"),
            ("aço", "QMTEST05"),
            ("suco3", "QMTEST07"),
            ("qmtest06", "QMTEST06"),
            ("FORJ", "QMTEST04"),
            ("FORJ", "QMTEST05"),
        ]
    )
    assert market.find_assets("").count() == 15
    assert market.find_assets().count() == 0


def test_asset_info_warns_on_ambiguous_and_unknown_terms(market, caplog):
    matches_df = market.asset_info("oleo4", "hold4", "nobody")
    assert to_multiset(
        matches_df.select("term", "codisi", "match_count")
    ) == to_multiset([("oleo4", "QMTEST12", 2), ("hold4", "QMTEST01", 1)])
    assert caplog.messages == [
        "2 assets match 'oleo4'; taking the first",
        "no asset matches 'nobody'",
    ]


def test_list_tickers(market):
    all_tickers = market.list_tickers(marker=None).collect()
    assert [row.list_position for row in all_tickers] == list(range(1, 15))
    assert all_tickers == sorted(all_tickers)
    assert to_multiset(market.list_tickers()) == to_multiset([("LEIL3", 1)])
    assert to_multiset(market.list_tickers("N2")) == to_multiset(
        [("OLEO4", 1), ("WATT11", 2)]
    )


def test_export_preserves_sort_order_across_part_files(market, as_if_large, tmp_path):
    market.export_quotes(str(tmp_path / "out"), asset_class="equity", columns="totneg")
    parts = [
        pq.read_table(path) for path in sorted(Path(tmp_path, "out").glob("part-*"))
    ]
    exported_row_numbers = [
        number for part in parts for number in part["totneg"].to_pylist()
    ]
    assert len(parts) > 1
    assert exported_row_numbers == get_matching_row_numbers(
        market, asset_class="equity"
    )


def test_open_reports_missing_table_name(spark, lake):
    with pytest.raises(MissingTableError, match="'quotes'"):
        Market.open(spark, lake.root)
    lake.quotes.replace(make_dataframe(spark, QUOTES[:1]))
    with pytest.raises(MissingTableError, match="'security_master'"):
        Market.open(spark, lake.root)
    write_master(lake, lake.quotes.read())
    with pytest.raises(MissingTableError, match="'bulletin_codes'"):
        Market.open(spark, lake.root)
    write_code_tables(lake)
    assert Market.open(spark, lake.root).quotes.count() == 1


def test_predefined_queries_accept_lake_root(spark, lake):
    lake.quotes.replace(
        make_dataframe(
            spark, [make_quote(codneg="ZORV3", data_pregao="2023-01-02"), *QUOTES]
        )
    )
    for query in (portfolio_quotes, find_assets):
        with pytest.raises(MissingTableError, match="'security_master'"):
            query(spark, lake.root)
    write_dimensions(lake)
    assert portfolio_quotes(spark, lake.root).count() == 1
    assert find_assets(spark, lake.root).count() == 2
