"""JSON records as a flat table: the union of their keys, nested objects as dotted columns."""

from __future__ import annotations

from collections.abc import Collection, Iterator, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, NullType, StringType, StructType, VariantType

from strata.functions.json_fields import member

Path = tuple[str, ...]


def _leaves(kind: DataType, path: Path = ()) -> Iterator[tuple[Path, DataType]]:
    if isinstance(kind, StructType):
        for field in kind.fields:
            yield from _leaves(field.dataType, (*path, field.name))
    elif path:
        yield path, kind


def _ddl(kind: DataType) -> str | None:
    """The type as text with every key quoted; None where keys of one object differ in case alone, which no stored table can hold."""
    if isinstance(kind, ArrayType):
        inner = _ddl(kind.elementType)
        return inner and f"array<{inner}>"
    if isinstance(kind, StructType):
        fields = [(f.name.replace("`", "``"), _ddl(f.dataType)) for f in kind.fields]
        if not fields or None in dict(fields).values() or len({name.lower() for name, _ in fields}) < len(fields):
            return None
        return f"struct<{', '.join(f'`{name}`: {inner}' for name, inner in fields)}>"
    return "string" if isinstance(kind, (NullType, VariantType)) else kind.simpleString()


def column_names(paths: list[Path], reserved: Collection[str] = ()) -> dict[Path, str]:
    """A name for each path such that no two are equal, nor one of the ``reserved``, when case is ignored.

    Names are dotted paths.  Where two clash, the shorter path, or else the first in order of text, keeps the plain name, and the others
    get a number: ``a.b`` for a key of that name, and ``a.b_2`` for the key ``b`` in an object ``a``.
    """
    names: dict[Path, str] = {}
    taken = {".".join(path).lower() for path in paths}
    used = {name.lower() for name in reserved}
    for path in sorted(paths, key=lambda path: (len(path), path)):
        plain = name = ".".join(path) or "_"
        number = 2
        while name.lower() in used or (name != plain and name.lower() in taken):
            name, number = f"{plain}_{number}", number + 1
        used.add(name.lower())
        names[path] = name
    return names


def _value(record: str, path: Path) -> Column:
    found = F.col(record)
    for key in path:
        found = member(found, key)
    return found


def flatten_records(records: DataFrame, value: str, declared: Mapping[str, Column] | None = None) -> DataFrame:
    """One column per leaf of the JSON objects in the VARIANT column ``value``, named like ``address.city``.

    Any key will do; :func:`column_names` says what becomes of keys whose names clash.  Lists stay whole; those with objects that
    no table can hold become JSON text.  A key whose values differ in type, or are all null, becomes text.  Spark merges the records'
    schemas, so only one schema reaches the driver.  Records without any key give rows without columns.

    ``declared`` columns come first and stand for the records' own keys of the same name.
    """
    declared = declared or {}
    merged = records.agg(F.schema_of_variant_agg(value)).first()[0]
    leaves = dict(_leaves(DataType.fromDDL(merged.replace("OBJECT<", "STRUCT<")))) if merged else {}
    leaves = {path: kind for path, kind in leaves.items() if path[0] not in declared}
    names = column_names(list(leaves), declared)
    columns = [column.alias(name) for name, column in declared.items()]
    for path, kind in leaves.items():
        found, target = _value(value, path), _ddl(kind)
        column = F.try_variant_get(found, "$", target) if target else F.to_json(found)
        columns.append(column.alias(names[path]))
    return records.select(*columns)
