"""Compare batch search with brute-force matching of every term to every security master row."""

import re
from functools import cache

import pytest

from quotelake.operators.master import build_master
from quotelake.operators.search import join_terms
from quotelake.plans import assets
from quotelake.sources.inputs import Inputs
from quotelake.workspace import stage
from tests.builders import collect_as_dicts, make_dataframe, make_quote, read_rows
from tests.comparison import to_multiset, get_physical_plan


def get_match_flags(term, row):
    ticker_match = re.search(rf"\b{re.escape(term)}\b", row["tickers_historicos"])
    return bool(ticker_match), term in row["nomes_historicos"], term == row["codisi"]


@cache
def within_edits(a, b, max_edits):
    if not a or not b:
        return len(a + b) <= max_edits
    if a[0] == b[0]:
        return within_edits(a[1:], b[1:], max_edits)
    suffix_pairs = [(a[1:], b), (a, b[1:]), (a[1:], b[1:])]
    return max_edits > 0 and any(
        within_edits(*pair, max_edits - 1) for pair in suffix_pairs
    )


@pytest.mark.parametrize("chunk_units", [2, 2048])
def test_join_terms_matches_brute_force_on_edge_case_substrings(
    spark, monkeypatch, chunk_units
):
    monkeypatch.setattr("quotelake.operators.search._CHUNK_UNITS", chunk_units)
    tickers = ["ÇÃO3", "A_B", "A-B-C-D", "A.", ".B", "X\\E1", "A  B", "B²"]
    names = [
        "AÇO 🙂 S/A",
        "A NAME OF MORE THAN TWELVE",
        "A NAME OF MORE OR LESS",
        "L1\nL2",
    ]
    quotes = [
        make_quote(codisi=f"I{n % 3}", codneg=ticker, nomres=names[n % 4])
        for n, ticker in enumerate(tickers)
    ]
    master_df = build_master(
        make_dataframe(spark, [*quotes, make_quote(codisi="BARE")])
    )
    rows = collect_as_dicts(master_df)
    texts = [
        row[column]
        for row in rows
        for column in ("tickers_historicos", "nomes_historicos")
    ]
    terms = {
        text[i:j] for text in texts for j in range(len(text) + 1) for i in range(j + 1)
    }
    terms |= {"BARE", "?", "A-B-D", "A NAME OF MORE THAN LESS"}

    terms_df = make_dataframe(
        spark, [{"term_upper": term} for term in terms], "term_upper string"
    )
    matches_df = join_terms(terms_df, master_df)
    assert to_multiset(
        matches_df.select("term_upper", "codisi", "by_ticker", "by_name", "by_isin")
    ) == to_multiset(
        (term, row["codisi"], *match_flags)
        for term in terms
        for row in rows
        if any(match_flags := get_match_flags(term, row))
    )


def test_substring_index_of_small_master_is_not_broadcast(spark, configure):
    configure({"spark.sql.adaptive.enabled": "false"})
    master_df = stage(
        build_master(
            make_dataframe(
                spark, [make_quote(codisi="I", codneg="LAKE3", nomres="LAKE")]
            )
        )
    )
    matches_df = join_terms(
        make_dataframe(spark, [{"term_upper": "AK"}], "term_upper string"), master_df
    )
    assert to_multiset(matches_df.select("term_upper", "codisi")) == to_multiset(
        [("AK", "I")]
    )
    join_strategies = re.findall(
        r"(\w+Join) \[(?:key|field),", get_physical_plan(matches_df, "simple")
    )
    assert join_strategies == ["SortMergeJoin"]


def test_fuzzy_suggestions_are_ranked_by_edit_distance(spark, data_dir):
    master_rows = collect_as_dicts(build_master(Inputs(spark, data_dir).quotes()))
    names = {name for row in master_rows for name in row["name_list"]}
    terms = {
        row["term"].upper()
        for row in read_rows(data_dir, "asset_searches")
        if row["term"]
    }
    expected = []
    for term in terms:
        if not any(any(get_match_flags(term, row)) for row in master_rows):
            candidates = sorted(
                (
                    min(edits for edits in range(3) if within_edits(term, name, edits)),
                    name,
                )
                for name in names
                if within_edits(term, name, 2)
            )
            expected += [
                (term, rank, name, edits)
                for rank, (edits, name) in enumerate(candidates[:3], 1)
            ]
    assert expected
    assert to_multiset(assets.fuzzy_asset_suggestions(spark, data_dir)) == to_multiset(
        expected
    )
