"""Sums that are exact, and an account of all investment that uses them.

Sums of floating-point numbers depend on the order of the rows, which changes from
run to run. Here every number stands for the shortest decimal that reads back as
it, all sums and products are exact, and only the final figures are rounded.
"""

from __future__ import annotations

import decimal
from collections.abc import Callable, Iterator, Sequence
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stakeflow.functions.ownership import STATE_CLASS, owner_class
from stakeflow.operators.allocation import STAKES, StakeSchema, valid_stakes
from stakeflow.operators.marts import positive_investments

#: Digits that hold any sum or product of numbers in double precision.
DIGITS = 4000
#: Groups whose sums a task holds before it passes them on.
HELD_GROUPS = 100_000


def exact_sums(df: DataFrame, keys: Sequence[str], values: Sequence[str], terms: Callable[..., Sequence[Decimal | None]] | None = None, names: Sequence[str] | None = None) -> DataFrame:
    """``keys`` with the exact sum of each of ``values`` as decimal text.

    ``values`` are numbers or such texts; NULL counts as nothing. With ``terms``,
    what that function makes of a row's values is summed up, under ``names``. Each
    task first sums its own rows, so a group of any size reaches the second step as
    a few rows."""
    names = list(names or values)

    def fold(batches: Iterator[pa.RecordBatch], make: Callable | None) -> Iterator[pa.RecordBatch]:
        sums: dict[tuple, list[Decimal]] = {}
        schema: list[pa.DataType] = []

        def held() -> pa.RecordBatch:
            columns = [pa.array([key[i] for key in sums], kind) for i, kind in enumerate(schema)]
            columns += [pa.array([str(total[i]) for total in sums.values()], pa.string()) for i in range(len(names))]
            return pa.RecordBatch.from_arrays(columns, [*keys, *names])

        with decimal.localcontext(decimal.Context(prec=DIGITS, traps=[])):
            for batch in batches:
                schema = [field.type for field in batch.schema][: len(keys)]
                for row in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                    numbers = [None if value is None else Decimal(str(value)) for value in row[len(keys) :]]
                    total = sums.setdefault(row[: len(keys)], [Decimal(0)] * len(names))
                    for i, number in enumerate(make(*numbers) if make else numbers):
                        if number is not None:
                            total[i] += number
                if len(sums) > HELD_GROUPS:
                    yield held()
                    sums.clear()
            if sums:
                yield held()

    kinds = ", ".join([*(f"{key} {df.schema[key].dataType.simpleString()}" for key in keys), *(f"{name} string" for name in names)])
    partial = df.select(*keys, *values).mapInArrow(lambda batches: fold(batches, terms), kinds)
    return partial.repartition(*keys).mapInArrow(lambda batches: fold(batches, None), kinds)


def shares(amount: Decimal, state: Decimal | None, private: Decimal | None) -> list[Decimal]:
    """What becomes of a block's ``amount`` under its summed stakes: source, state
    company, private companies, fallback, lost and excess."""
    nothing = Decimal(0)
    if state is None or private is None:
        return [amount, amount, nothing, amount, nothing, nothing]
    over = state + private - 1
    known = over.is_finite()
    return [amount, amount * state, amount * private, nothing, -amount * over if known and over < 0 else nothing, amount * over if known and over > 0 else nothing]


def reconcile_investment_totals(investments: DataFrame, stakes: DataFrame, schema: StakeSchema = STAKES) -> DataFrame:
    """Where each year's positive investment goes: source_mmusd is the sum of all
    rows; pemex_mmusd and private_mmusd are what the owner classes get, of which
    fallback_mmusd comes from blocks without a valid stake; lost_mmusd is what stakes
    that add up to less than one leave out, excess_mmusd what stakes above one count
    twice. Source = pemex + private + lost - excess before rounding. Infinite amounts
    are left out. The same rows give the same figures bit for bit in any order."""
    rows = positive_investments(investments).where(F.col("ejercido") < float("inf"))
    by_block = exact_sums(rows.select("bloque", F.col("ano").alias("year"), "ejercido"), ["bloque", "year"], ["ejercido"])
    weight = F.col(schema.weight).cast("double")
    is_state = owner_class(schema.company) == STATE_CLASS
    owned = valid_stakes(stakes, schema).where(F.col(schema.key).isNotNull()).select(
        F.col(schema.key).alias("bloque"), F.when(is_state, weight).alias("state"), F.when(~is_state, weight).alias("private")
    )
    split = by_block.join(exact_sums(owned, ["bloque"], ["state", "private"]), "bloque", "left")
    names = ["source_mmusd", "pemex_mmusd", "private_mmusd", "fallback_mmusd", "lost_mmusd", "excess_mmusd"]
    totals = exact_sums(split, ["year"], ["ejercido", "state", "private"], shares, names)
    return totals.select("year", *[F.col(name).cast("double").alias(name) for name in names])
