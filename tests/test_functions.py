import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stakeflow.functions import text
from stakeflow.functions.ownership import owner_class

# (input, expected) for the name-cleaning rule.
NAME_CASES = [
    ("Año", "ano"),
    ("Interés de participación", "interes_de_participacion"),
    ("Petróleo (MMb)", "petroleo_mmb"),
    ("Monto %", "monto"),
    ("a - b", "a__b"),
    ("a\nb", "a\nb"),
    ("Unnamed: 3", "unnamed_3"),
    ("2024", "2024"),
    ("%", ""),
    ("Aceite (Mbd).1", "aceite_mbd1"),
    ("Straße Æther Øl Œuvre", "strasse_aether_ol_oeuvre"),
    (" Peso  ", "peso"),
]

# (input, expected) for the cell-cleaning rule (case and punctuation kept).
TEXT_CASES = [
    ("\t México \n", "Mexico"),
    ("Straße, S.A.", "Strasse, S.A."),
    ("  CRUDO Y GAS SIERRA PLATA GMBH\t", "CRUDO Y GAS SIERRA PLATA GMBH"),
    ("Canadá", "Canada"),
    ("a  b", "a  b"),
    ("Café", "Cafe"),
    (None, None),
]

# (file name, table name) for workbook files.
FILE_CASES = [
    ("Inversión Detalle.xlsx", "inversion_detalle"),
    ("v1.2-final.xlsx", "v12final"),
    ("a.xlsx.xlsx", "a"),
    ("Inversión Detalle 2019-03 lote 0000017.xlsx", "inversion_detalle_201903_lote_0000017"),
    ("Reservas  Detalle 2020-01 lote 0100002.xlsx", "reservas__detalle_202001_lote_0100002"),
    ("~$Copia de Reservas (v1.2-final).xlsx", "copia_de_reservas_v12final"),
]


def evaluate(spark, values, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r[0] for r in df.orderBy("i").select(expr("v")).collect()]


def test_clean_name_cases(spark):
    got = evaluate(spark, [c[0] for c in NAME_CASES], text.clean_name)
    assert got == [c[1] for c in NAME_CASES]


def test_clean_text_cases(spark):
    got = evaluate(spark, [c[0] for c in TEXT_CASES], text.clean_text)
    assert got == [c[1] for c in TEXT_CASES]


def test_clean_text_null_placeholder(spark):
    assert evaluate(spark, [None, " x "], lambda c: text.clean_text(c, "nan")) == ["nan", "x"]


def test_owner_class(spark):
    names = ["PEMEX Exploración", "  pemex ", "Filial Pemex Sur", "Pémex", None, "Shell"]
    got = evaluate(spark, names, owner_class)
    assert got == ["PEMEX", "PEMEX", "PEMEX", "Private company", "Private company", "Private company"]


def test_fold_has_no_python_in_plan(spark):
    df = spark.createDataFrame([("Año",)], "v string").select(text.clean_name("v"), text.clean_text("v"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan


latin = st.text(alphabet=st.characters(min_codepoint=0x20, max_codepoint=0x24F), max_size=30)


@settings(max_examples=15, deadline=None)
@given(st.lists(latin, min_size=1, max_size=20))
def test_cleaning_is_idempotent_and_ascii(spark, values):
    once = evaluate(spark, values, text.clean_text)
    twice = evaluate(spark, once, text.clean_text)
    assert once == twice
    assert all(v is None or v.isascii() for v in once)
    names = evaluate(spark, values, text.clean_name)
    assert evaluate(spark, names, text.clean_name) == names
    # Names keep every whitespace character (tabs, newlines, U+0085 ...);
    # everything else in them is ASCII.
    assert all(v is None or (all(c.isascii() or c.isspace() for c in v) and v == v.lower() and " " not in v) for v in names)


@pytest.mark.parametrize("ch", ["\t", "\n", "\r", "\x0b", "\x0c", "\x1c", "\x1f", " ", " ", "　"])
def test_strip_removes_python_whitespace(spark, ch):
    assert evaluate(spark, [f"{ch}x{ch}"], text.strip_whitespace) == ["x"]


def test_units_and_spaces_survive(spark):
    labels = ["Volumen (m³)", "Gas 60 °F", "x\u2003total", "km² 1º 2ª"]
    assert evaluate(spark, labels, text.clean_text) == ["Volumen (m3)", "Gas 60 degF", "x total", "km2 1o 2a"]
    assert evaluate(spark, labels, text.clean_name) == ["volumen_m3", "gas_60_degf", "x_total", "km2_1o_2a"]
