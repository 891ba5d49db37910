import datetime as dt

from stakeflow.operators import quality
from tests import golden


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def stakes(spark):
    return spark.createDataFrame(golden.STAKES, golden.STAKES_SCHEMA)


def test_validate_stake_sums(spark):
    got = {r.bloque: (r.holders, r.stake_sum, r.status) for r in quality.validate_stake_sums(stakes(spark)).collect()}
    assert got["B1"] == (1, 1.0, "ok")
    assert got["B3"] == (0, None, "no_valid_stake")
    assert got["B4"] == (1, 0.5, "under")
    assert got["B5"][2] == "over" and got["B5"][0] == 2
    assert got["B7"] == (1, 0.0, "under")
    assert None not in got


def test_duplicate_stake_rows(spark):
    extra = [("B6", None, "Operador", 0.1, None), ("B5", "Gama Gas", "Operador", 0.6, "Canada,Mexico")]
    df = spark.createDataFrame(golden.STAKES + extra, golden.STAKES_SCHEMA)
    got = rows(quality.duplicate_stake_rows(df))
    assert got == sorted([("B5", "Gama Gas", 3, True), ("B6", None, 2, False)], key=repr)


def test_blocks_with_valid_stakes(spark):
    got = dict(rows(quality.blocks_with_valid_stakes(stakes(spark))))
    assert got == {"B1": 1, "B2": 2, "B4": 1, "B5": 2, "B6": 2, "B7": 1, "B8": 1}


def test_block_ownership_profile_and_mix(spark):
    profile = quality.block_ownership_profile(stakes(spark))
    got = {r.bloque: (r.holders, r.state_stake, r.private_stake, r.mix) for r in profile.collect()}
    assert got["B1"] == (1, 1.0, 0.0, "state")
    assert got["B2"] == (2, 0.4, 0.6, "mixed")
    assert got["B6"] == (2, 0.75, 0.25, "mixed")
    assert got["B8"] == (1, 0.0, 1.0, "private")
    summary = {r.mix: (r.blocks, r.mean_holders) for r in quality.ownership_mix_summary(profile).collect()}
    assert summary["state"] == (1, 1.0)
    assert summary["mixed"] == (2, 2.0)
    assert summary["private"] == (4, 1.25)


def test_classify_owners_counts_every_row(spark):
    got = {r.empresa: (r.operator_class, r.stake_rows) for r in quality.classify_owners(stakes(spark)).collect()}
    assert got[None] == ("Private company", 1)
    assert got["  Filial PEMEX Sur "] == ("PEMEX", 1)
    assert got["Beta Oil"] == ("Private company", 5)


def test_unmatched_fact_keys(spark):
    facts = spark.createDataFrame([("b8",), ("b8",), (" B1 ",), ("B9",), (None,), ("B1",)], "bloque string")
    got = rows(quality.unmatched_fact_keys({"inversion_detalle": facts}, stakes(spark)))
    assert got == sorted(
        [("inversion_detalle", "b8", 2, "B8"), ("inversion_detalle", " B1 ", 1, "B1"), ("inversion_detalle", "B9", 1, None)],
        key=repr,
    )


def test_quarantine_partitions_investments(spark):
    inv = spark.createDataFrame(golden.INVESTMENTS + [("B1", 2022, -0.0)], golden.INVESTMENTS_SCHEMA)
    got = [(r.ejercido, r.reason) for r in quality.quarantine_investment_rows(inv).collect()]
    reasons = sorted(reason for _, reason in got)
    assert reasons == ["negative_spend", "null_spend", "null_spend", "zero_spend", "zero_spend"]
    positive = inv.where("ejercido > 0 AND NOT isnan(ejercido)").count()
    assert positive + len(got) == inv.count()


def test_company_name_variants(spark):
    df = spark.createDataFrame(
        [("B1", "Pemex E&P"), ("B2", "PEMEX E&P "), ("B3", "Pémex EP"), ("B4", "Otra"), ("B5", "Pemex E&P")],
        "bloque string, empresa string",
    )
    got = rows(quality.company_name_variants(df))
    assert got == [("pemex_ep", 3, 4, ["PEMEX E&P ", "Pemex E&P", "Pémex EP"])]


def test_restated_production_rows(spark):
    t = dt.datetime
    prod = spark.createDataFrame(
        [
            (dt.date(2020, 1, 1), "B1", "C1", 1.0, 2.0, t(2020, 2, 1)),
            (dt.date(2020, 1, 1), "B1", "C1", 1.0, 2.0, t(2020, 2, 2)),
            (dt.date(2020, 1, 1), "B1", "C1", 1.5, 2.0, t(2021, 1, 1)),
            (dt.date(2020, 1, 1), None, "C1", None, 2.0, t(2020, 2, 1)),
            (dt.date(2020, 1, 1), None, "C1", None, 2.0, t(2020, 3, 1)),
        ],
        "fecha date, bloque string, campo string, aceite_mbd double, gas_mmpcd double, fecha_publicacion timestamp",
    )
    got = rows(quality.restated_production_rows(prod))
    assert got == [(dt.date(2020, 1, 1), "B1", "C1", 2, 3, t(2020, 2, 1), t(2021, 1, 1))]


def test_late_published_rows(spark):
    t = dt.datetime
    inv = spark.createDataFrame(
        [
            ("B1", 2020, 2, t(2021, 2, 28)),
            ("B1", 2020, 2, t(2021, 3, 1)),
            ("B1", 2020, 13, t(2021, 12, 31)),
            ("B1", 2020, None, t(2022, 1, 1)),
            ("B1", None, 1, t(2020, 1, 1)),
            ("B1", 2020, 1, None),
        ],
        "bloque string, ano bigint, mes bigint, fecha_publicacion timestamp",
    )
    got = rows(quality.late_published_rows({"inversion_detalle": inv}))
    # Feb 2020 ends on the 29th; +365 days is 2021-02-28, so only the second row is late.
    assert got == [("inversion_detalle", 2020, 4, 2)]


def test_year_coverage_and_null_counts(spark):
    inv = spark.createDataFrame([("B1", 2014), ("B1", 2015), ("B2", None), ("B2", None)], "bloque string, ano bigint")
    got = rows(quality.year_coverage({"inversion_detalle": inv}))
    assert got == sorted(
        [("inversion_detalle", 2014, 1, False), ("inversion_detalle", 2015, 1, True), ("inversion_detalle", None, 2, False)],
        key=repr,
    )
    nulls = rows(quality.column_null_counts({"t": inv}))
    assert nulls == [("t", "ano", 4, 2), ("t", "bloque", 4, 0)]
