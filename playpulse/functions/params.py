"""Reading values out of parameter bags.

A bag is ``array<struct<key, value<string_value, int_value, float_value, double_value>>>``.
The value of key ``k`` is taken from the *last* entry keyed exactly ``k``; within it, the
first non-NULL slot in the order string, int, float, double. It is then converted to the
type the parameter registry declares for ``k``. Everything here is a plain Catalyst
expression (``filter`` + ``element_at``), so extraction runs inside the scan's stage and
never leaves the JVM.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

VALUE_TYPES = ("bigint", "double", "string")
#: Text that counts as a number; casts alone would also take ``5d``.
NUMBER = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def last_entry(bag: str, key: str) -> str:
    """SQL of the last entry of the column ``bag`` whose key equals ``key`` exactly, or NULL."""
    text = key.replace("\\", "\\\\").replace("'", "\\'")
    return f"try_element_at(filter(`{bag}`, e -> e.key = '{text}'), -1)"


def distinct_names(names: list[str], taken=()) -> list[str]:
    """The names, with a number after each that another one equals but for case."""
    used, out = {t.lower() for t in taken}, []
    for name in names:
        free, n = name, 1
        while free.lower() in used:
            n += 1
            free = f"{name}__{n}"
        used.add(free.lower())
        out.append(free)
    return out


def typed_columns_from_bags(df: DataFrame, wanted: list[tuple[str, str, str, str]]) -> DataFrame:
    """Add one typed column for each ``(bag, key, type, name)``, all of them in one projection.

    Each bag is turned round, so that the last entry of a key comes first, and split into keys and
    values: finding a key's place there needs no function call for each entry. The steps are
    projections of their own, which Catalyst computes once per row instead of once per column.
    """
    bags = {bag: f"__bag{i}" for i, bag in enumerate(dict.fromkeys(w[0] for w in wanted))}
    own = [quoted(c) for c in df.columns]
    turned = df.select(*own, *[F.reverse(bag).alias(name) for bag, name in bags.items()])
    split = turned.select(*own, *[F.col(name)[part].alias(f"{name}_{part}") for name in bags.values() for part in ("key", "value")])

    def last_value(bag: str, key: str) -> Column:
        place = F.array_position(f"{bags[bag]}_key", F.lit(key)).cast("int")  # 0 if it isn't there
        return F.get(f"{bags[bag]}_value", place - 1)

    found = [F.struct(last_value(bag, key).alias("value")).alias(f"__v{i}") for i, (bag, key, *_) in enumerate(wanted)]
    typed = [slot_value(f"__v{i}", kind).alias(name) for i, (*_, kind, name) in enumerate(wanted)]
    return split.select(*own, *found).select(*own, *typed)


def quoted(name: str) -> Column:
    """The column of exactly this name, whatever characters it has."""
    return F.col("`" + name.replace("`", "``") + "`")


def _whole_number(x: str) -> str:
    """A double with no fraction as bigint; NULL for fractions, NaN, infinities and overflow."""
    fits = f"NOT isnan({x}) AND {x} >= -9223372036854775808D AND {x} < 9223372036854775808D AND {x} = floor({x})"
    return f"CASE WHEN {fits} THEN CAST({x} AS BIGINT) END"


def _number(text: str, kind: str) -> str:
    return f"try_cast(CASE WHEN {text} RLIKE r'{NUMBER}' THEN {text} END AS {kind})"


def _no_nan(x: str) -> str:
    return f"CASE WHEN NOT isnan({x}) THEN {x} END"


def _plain_text(x: str) -> str:
    """A double as text without an exponent: the same digits with the decimal point moved."""
    digits = "regexp_replace(substring_index(t, 'E', 1), '[-.]', '')"
    before = "(try_cast(substring_index(t, 'E', -1) AS INT) + 1)"  # digits before the point
    plain = f"""CASE
        WHEN {before} >= length({digits}) THEN concat(rpad({digits}, {before}, '0'), '.0')
        WHEN {before} > 0 THEN concat(substring({digits}, 1, {before}), '.', substring({digits}, {before} + 1))
        ELSE concat('0.', repeat('0', -{before}), {digits}) END"""
    moved = f"concat(if(startswith(t, '-'), '-', ''), regexp_replace({plain}, r'(\\.[0-9]+?)0+$', '$1'))"
    return f"get(transform(array(CAST({x} AS STRING)), t -> if(contains(t, 'E'), {moved}, t)), 0)"


def slot_value(entry: str, value_type: str = "string") -> Column:
    """First non-NULL slot of a bag entry, given as SQL, converted to ``value_type``.

    The conversion is one parsed text: a table has dozens of parameters, and putting each together from
    ``Column`` calls takes longer than many a query.
    """
    s, i, f, d = (f"{entry}.value.{slot}_value" for slot in ("string", "int", "float", "double"))
    if value_type == "bigint":
        number = f"coalesce({_number(s, 'BIGINT')}, {_whole_number(_number(s, 'DOUBLE'))})"
        numbers = number, i, _whole_number(f), _whole_number(d)
    elif value_type == "double":
        numbers = _no_nan(_number(s, "DOUBLE")), f"CAST({i} AS DOUBLE)", _no_nan(f), _no_nan(d)
    elif value_type == "string":
        # Most parameters are missing in most rows; those skip the rewriting of numbers.
        number = f"CASE WHEN {f} IS NOT NULL OR {d} IS NOT NULL THEN {_plain_text(f'coalesce({f}, {d})')} END"
        return F.expr(f"coalesce({s}, CAST({i} AS STRING), {number})")
    else:
        raise ValueError(f"unknown parameter type {value_type!r}; expected one of {VALUE_TYPES}")
    first, second, third, last = numbers
    return F.expr(
        f"CASE WHEN {s} IS NOT NULL THEN {first} WHEN {i} IS NOT NULL THEN {second} WHEN {f} IS NOT NULL THEN {third} ELSE {last} END"
    )


def param(key: str, value_type: str = "string", bag: str = "event_params") -> Column:
    """``p(key)``: the typed value of ``key`` in ``bag``."""
    return slot_value(last_entry(bag, key), value_type)


@dataclass(frozen=True)
class ParamRegistry:
    """Declared parameter types per scope (``event`` or ``user``)."""

    types: dict  # (scope, key) -> value_type

    @classmethod
    def from_table(cls, registry: DataFrame) -> "ParamRegistry":
        # One row for each column that it shapes, so it is read on the driver.
        rows = registry.select("param_scope", "param_key", "value_type").collect()
        types = {}
        for r in rows:
            if r.value_type not in VALUE_TYPES:
                raise ValueError(f"parameter {r.param_key!r} has unknown type {r.value_type!r}")
            types[(r.param_scope, r.param_key)] = r.value_type
        return cls(types)

    def type_of(self, key: str, scope: str = "event", default: str = "string") -> str:
        return self.types.get((scope, key), default)

    def keys(self, scope: str = "event") -> list[str]:
        return [k for (s, k) in self.types if s == scope]

    def column(self, key: str, scope: str = "event") -> Column:
        bag = "event_params" if scope == "event" else "user_properties"
        return param(key, self.type_of(key, scope), bag)


def typed_params(registry: ParamRegistry, keys, prefix: str = "event_params__") -> list[Column]:
    """``p(k)`` for each key, typed per the registry and named ``<prefix><key>``."""
    return [registry.column(k).alias(prefix + k) for k in keys]


def text_params(keys, prefix: str = "") -> list[Column]:
    """``p(k)`` as text for each key."""
    return [param(k, "string").alias(prefix + k) for k in keys]
