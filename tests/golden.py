"""Hand-computed inputs and expected outputs for the allocation rules.

The rows are invented for the tests; companies and blocks are not real.

The stake rows cover: a state-only block, a mixed block, a block whose only
stake is NULL, a block with one NULL stake, a duplicated stake, a padded
state name next to a NULL company, a zero stake, a block only reached by a
differently cased key, and a stake row with a NULL block.
"""

from __future__ import annotations

import datetime as dt

STAKES_SCHEMA = "bloque string, empresa string, rol string, interes_de_participacion double, pais string"
STAKES = [
    ("B1", "Pemex Exploracion y Produccion", "Operador", 1.0, "Mexico"),
    ("B2", "Alfa Energia, S.A. de C.V.", "Operador", 0.6, "Australia"),
    ("B2", "Pemex Exploracion y Produccion", "Socio Financiero", 0.4, "Mexico"),
    ("B3", "Beta Oil", "Operador", None, "Italia"),
    ("B4", "Beta Oil", "Operador", 0.5, "Italia"),
    ("B4", "Gama Gas", "Socio Financiero", None, "Canada,Mexico"),
    ("B5", "Gama Gas", "Operador", 0.6, "Canada,Mexico"),
    ("B5", "Gama Gas", "Operador", 0.6, "Canada,Mexico"),
    ("B6", "  Filial PEMEX Sur ", "Operador", 0.75, "Mexico"),
    ("B6", None, "Socio Financiero", 0.25, None),
    ("B7", "Beta Oil", "Operador", 0.0, "Italia"),
    ("B8", "Beta Oil", "Operador", 1.0, "Italia"),
    (None, "Beta Oil", "Operador", 1.0, "Italia"),
]

INVESTMENTS_SCHEMA = "bloque string, ano bigint, ejercido double"
INVESTMENTS = [
    ("B1", 2016, 100.0),
    ("B2", 2016, 50.0),
    ("B9", 2016, 10.0),
    ("B1", 2016, -5.0),
    ("B3", 2017, 20.0),
    ("B4", 2017, 40.0),
    ("B5", 2018, 10.0),
    ("B6", 2019, 8.0),
    ("B7", 2020, 9.0),
    (None, 2021, 3.0),
    ("b8", 2021, 4.0),
    ("B1", 2022, 0.0),
    ("B1", 2022, None),
    ("B1", None, 7.0),
    ("B1", 2023, float("nan")),
]

RESERVES_SCHEMA = "fecha date, bloque string, categoria string, petroleo_mmb double, gas_mmmpc double"
RESERVES = [
    (dt.date(2016, 1, 1), "B1", "2P", 100.0, 200.0),
    (dt.date(2016, 7, 1), "B1", "2P", 100.0, 200.0),
    (dt.date(2016, 1, 1), "B2", "2P", 10.0, None),
    (dt.date(2016, 1, 1), "B1", "1P", 999.0, 999.0),
    (dt.date(2016, 1, 1), "B1", "2p", 999.0, 999.0),
    (dt.date(2016, 1, 1), "B1", None, 999.0, 999.0),
    (dt.date(2017, 1, 1), "B9", "2P", -5.0, 0.0),
    (dt.date(2018, 1, 1), "B1", "2P", 0.004, 0.001),
    (dt.date(2018, 1, 1), "B9", "2P", 0.004, 0.001),
    (dt.date(2024, 12, 31), "B6", "2P", 1.0, 0.5),
    (None, "B3", "2P", 2.0, 3.0),
]

# Investment mart, in order: NULL year first; the -5 reversal, the zero, the
# NULL and the NaN spends are dropped; B3's only stake is NULL so it falls
# back; half of B4 goes to nobody; B5's duplicated stake allocates 120%; a
# NULL company is private; a zero stake blocks the fallback; NULL and
# differently cased keys fall back.
EXPECTED_INVESTMENT_MART = [
    (None, "PEMEX", 7.0),
    (2016, "PEMEX", 130.0),
    (2016, "Private company", 30.0),
    (2017, "PEMEX", 20.0),
    (2017, "Private company", 20.0),
    (2018, "Private company", 12.0),
    (2019, "PEMEX", 6.0),
    (2019, "Private company", 2.0),
    (2020, "Private company", 0.0),
    (2021, "PEMEX", 7.0),
]

# Reserves mart, in order: snapshots of a year add up; a sum of only NULLs is
# NULL; no sign filter; rounding after the sum; 0.125 rounds away from zero.
EXPECTED_RESERVES_MART = [
    (None, "PEMEX", 2.0, 3.0),
    ("2016", "PEMEX", 204.0, 400.0),
    ("2016", "Private company", 6.0, None),
    ("2017", "PEMEX", -5.0, 0.0),
    ("2018", "PEMEX", 0.01, 0.0),
    ("2024", "PEMEX", 0.75, 0.38),
    ("2024", "Private company", 0.25, 0.13),
]

# Donut shares for 2016 and 2024 from the rounded mart.
EXPECTED_RESERVE_SHARES = [
    ("2016", "PEMEX", 97.1, 100.0),
    ("2016", "Private company", 2.9, None),
    ("2024", "PEMEX", 75.0, 74.5),
    ("2024", "Private company", 25.0, 25.5),
]
