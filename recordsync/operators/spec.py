"""Declarative record normalisation: flatten nested records, then apply a spec.

A *spec* is an ordered list of ``(field, [action, ...])`` pairs.  Fields are
dotted leaf paths of the flattened record (``title.value``,
``type.term.en_GB``); actions run in order and later ones see earlier
results.  The whole spec compiles to a chain of projections, so Catalyst
prunes the nested columns that no action reads and the work stays in the JVM.

Actions (``type`` key):

* ``add`` - create the field as null when it is absent.
* ``drop`` - remove it and skip its remaining actions.
* ``lowercase``, ``strip`` - in place.
* ``fill_from`` {source} - fill nulls (not '') from another field.
* ``cast`` {to_type, to} - ``datetime``, ``date``, ``string``/``str``, ``int``,
  ``float``; unparsable values become null.  ``datetime`` writes in place.
* ``fill_null`` {value} - null and '' become a constant.
* ``extract_from_list`` {value_path, match{path, equals, fallback}, list_path,
  default, to} - one value from the first (matching) list item.
* ``concat_fields`` {fields, separator, to} - join non-blank fields.
* ``join_from_list`` {value_path | value_paths, item_separator, separator,
  dedupe, to} - join a value of every item.
* ``lookup_from_dataframe`` {reference, lookup_key, value_column, default,
  repeated, to} - left join to a named context table.  A repeated key raises
  while the job runs; with ``repeated`` ``greatest`` it takes its greatest value.
* ``map_values`` {mapping, default} - exact recode; ``__SELF__`` keeps unmapped.
* ``if_null_else`` {null_value, else_value, treat_empty_string_as_null, to}.
* ``rename`` {to} - later actions follow the new name; an existing target is replaced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recordsync.functions.text import blank, literal_map, strip, to_int, to_number

KEEP = "__SELF__"


def q(name: str) -> Column:
    """Column by exact name, dots included."""
    return F.col(f"`{name}`")


def flatten_records(df: DataFrame, locales=("en_GB", "en_US"), sep: str = ".") -> DataFrame:
    """One column per dotted leaf path; lists stay whole; locale maps expand per locale.

    An empty struct gives no column.  Map columns with string keys become one
    column per requested locale (``abstract.en_GB``), since their keys are data.
    """
    cols = []

    def walk(expr: Column, dtype, name: str):
        if isinstance(dtype, T.StructType):
            for f in dtype.fields:
                walk(expr.getField(f.name), f.dataType, f"{name}{sep}{f.name}" if name else f.name)
        elif isinstance(dtype, T.MapType) and isinstance(dtype.keyType, T.StringType):
            for loc in locales:
                sub = F.try_element_at(expr, F.lit(loc))
                walk(sub, dtype.valueType, f"{name}{sep}{loc}")
        else:
            cols.append(expr.alias(name))

    for f in df.schema.fields:
        walk(F.col(f"`{f.name}`"), f.dataType, f.name)
    return df.select(*cols)


def locales_of(df: DataFrame) -> tuple[str, ...]:
    """Every locale that the locale maps outside of lists use; one small row reaches the driver."""
    maps = []

    def walk(expr: Column, dtype):
        if isinstance(dtype, T.StructType):
            for f in dtype.fields:
                walk(expr.getField(f.name), f.dataType)
        elif isinstance(dtype, T.MapType) and isinstance(dtype.keyType, T.StringType):
            maps.append(F.collect_set(F.array_sort(F.map_keys(expr))))

    for f in df.schema.fields:
        walk(q(f.name), f.dataType)
    found = df.agg(*maps).first() if maps else ()
    return tuple(sorted({locale for column in found for keys in column for locale in keys}))


def path_expr(expr: Column, dtype, path) -> tuple[Column, object]:
    """Follow ``path`` through structs and maps; a broken path gives null."""
    for key in path:
        if isinstance(dtype, T.StructType) and key in dtype.fieldNames():
            expr, dtype = expr.getField(key), dtype[key].dataType
        elif isinstance(dtype, T.MapType):
            expr, dtype = F.try_element_at(expr, F.lit(key)), dtype.valueType
        else:
            return F.lit(None), T.NullType()
    return expr, dtype


def _as_text(expr: Column, dtype) -> Column:
    if isinstance(dtype, (T.StructType, T.ArrayType, T.MapType)):
        return F.to_json(expr)
    return expr.cast("string")


def _cast(c: Column, to_type: str) -> Column:
    if to_type == "datetime":
        return F.try_to_timestamp(c.cast("string"))
    if to_type == "date":
        return F.try_to_date(c.cast("string"))
    if to_type in ("string", "str"):
        return c.cast("string")
    if to_type == "int":
        return to_int(c)
    if to_type == "float":
        return to_number(c)
    raise ValueError(f"cast: unsupported type {to_type!r}")


def _extract(arr: Column, elem, action: dict) -> Column:
    value_path = action.get("value_path", [])
    default = action.get("default")
    dflt = F.lit(default)
    match = action.get("match")
    list_path = action.get("list_path")

    def value_of(item, item_type, with_list_path):
        obj, otype = item, item_type
        if with_list_path and list_path:
            inner, itype = path_expr(obj, otype, list_path)
            if not isinstance(itype, T.ArrayType):
                return dflt
            obj = F.get(inner, 0)
            otype = itype.elementType
            v, _ = path_expr(obj, otype, value_path)
            return F.when(F.size(inner) > 0, F.coalesce(v, dflt)).otherwise(dflt)
        v, _ = path_expr(obj, otype, value_path)
        return F.coalesce(v, dflt) if default is not None else v

    empty = arr.isNull() | (F.size(arr) == 0)
    if not match:
        return F.when(empty, dflt).otherwise(value_of(F.get(arr, 0), elem, False))
    mpath, equals = match["path"], match["equals"]

    def pred(x):
        v, _ = path_expr(x, elem, mpath)
        return F.coalesce(v == F.lit(equals), F.lit(False))
    matched = F.filter(arr, pred)
    found = value_of(F.get(matched, 0), elem, True)
    if match.get("fallback") == "first_item":
        miss = value_of(F.get(arr, 0), elem, False)
    else:
        miss = dflt
    return F.when(empty, dflt).when(F.size(matched) > 0, found).otherwise(miss)


def _join_list(arr: Column, elem, action: dict) -> Column:
    item_sep = action.get("item_separator", " ")
    sep = action.get("separator", "; ")
    paths = action.get("value_paths")

    def item_text(x):
        if paths:
            parts = []
            for p in paths:
                v, vt = path_expr(x, elem, p)
                t = _as_text(v, vt)
                parts.append(F.when(~blank(t), t))
            return F.nullif(F.concat_ws(item_sep, *parts), F.lit(""))
        v, vt = path_expr(x, elem, action.get("value_path") or [])
        t = _as_text(v, vt)
        return F.when(~blank(t), t)

    values = F.filter(F.transform(arr, item_text), lambda v: v.isNotNull())
    if action.get("dedupe"):
        values = F.array_distinct(values)
    return F.nullif(F.array_join(values, sep), F.lit(""))


class _Record:
    """Column expressions of a record under construction, flushed into one select.

    Actions only compose ``Column`` expressions; the DataFrame is re-projected
    when a join is needed and once at the end, so a long spec costs one
    analysis instead of one per action.
    """

    def __init__(self, df: DataFrame):
        self._reset(df)

    def _reset(self, df: DataFrame):
        self.df = df
        self.exprs = {c: q(c) for c in df.columns}
        self.types = {f.name: f.dataType for f in df.schema.fields}

    def has(self, name: str) -> bool:
        return name in self.exprs

    def get(self, name: str) -> Column:
        return self.exprs[name]

    def dtype(self, name: str):
        if name not in self.types:
            self.types[name] = self.df.select(self.exprs[name].alias("_t")).schema["_t"].dataType
        return self.types[name]

    def put(self, name: str, expr: Column, dtype=None):
        self.exprs[name] = expr
        self.types.pop(name, None)
        if dtype is not None:
            self.types[name] = dtype

    def drop(self, name: str):
        self.exprs.pop(name, None)
        self.types.pop(name, None)

    def rename(self, old: str, new: str):
        expr, dtype = self.exprs.pop(old), self.types.pop(old, None)
        self.drop(new)
        self.put(new, expr, dtype)

    def flush(self) -> DataFrame:
        self._reset(self.df.select(*[e.alias(n) for n, e in self.exprs.items()]))
        return self.df


def _empty_text(c: Column) -> Column:
    return c.cast("string") == ""


def fill_null(record: _Record, field: str, action: dict) -> Column:
    value = record.get(field)
    return F.when(value.isNull() | _empty_text(value), F.lit(action["value"])).otherwise(value)


def if_null_else(record: _Record, field: str, action: dict) -> Column:
    value = record.get(field)
    missing = value.isNull() | _empty_text(value) if action.get("treat_empty_string_as_null") else value.isNull()
    return F.when(missing, F.lit(action["null_value"])).otherwise(F.lit(action["else_value"]))


def map_values(record: _Record, field: str, action: dict) -> Column:
    text, default = record.get(field).cast("string"), action.get("default")
    recoded = F.try_element_at(literal_map(action["mapping"]), text)
    return recoded if default is None else F.coalesce(recoded, text if default == KEEP else F.lit(default))


def fill_from(record: _Record, field: str, action: dict) -> Column:
    source = action["source"]
    return F.coalesce(record.get(field), record.get(source).cast(record.dtype(field))) if record.has(source) else record.get(field)


def concat_fields(record: _Record, field: str, action: dict) -> Column:
    absent = [f for f in action["fields"] if not record.has(f)]
    if absent:
        raise ValueError(f"concat_fields: fields {absent} are not in the record")
    parts = [F.when(~blank(c), c.cast("string")) for c in map(record.get, action["fields"])]
    return F.nullif(F.concat_ws(action.get("separator", " "), *parts), F.lit(""))


def from_list(of_items, otherwise):
    """An action on lists: ``of_items`` of the list and its item type; fields of another type give ``otherwise``."""

    def value(record: _Record, field: str, action: dict) -> Column:
        kind = record.dtype(field)
        return of_items(record.get(field), kind.elementType, action) if isinstance(kind, T.ArrayType) else otherwise(action)

    return value


def look_up(record: _Record, field: str, action: dict, context: dict) -> None:
    """Join the named table to the record; its rows are first reduced to one for each key."""
    name, key, value = action["reference"], action["lookup_key"], action["value_column"]
    if name not in context:
        raise ValueError(f"lookup_from_dataframe: reference {name!r} not given")
    if not {key, value} <= set(context[name].columns):
        raise ValueError(f"lookup_from_dataframe: {key!r}/{value!r} not in {name!r}")
    found = F.max(q(value))
    if action.get("repeated") != "greatest":
        repeated = F.concat(F.lit(f"lookup_from_dataframe: {name} repeats the key "), q(key).cast("string"))
        found = F.when(F.count(F.lit(1)) > 1, F.raise_error(F.max(repeated))).otherwise(found)
    one_each = context[name].where(q(key).isNotNull()).groupBy(q(key).alias("_key")).agg(found.alias("_value"))
    joined = record.flush().join(one_each, q(field) == F.col("_key"), "left")
    filled = F.col("_value") if action.get("default") is None else F.coalesce("_value", F.lit(action["default"]))
    record._reset(joined.withColumn(action.get("to", field), filled).drop("_key", "_value"))


#: Actions that give a field a new value where it stands, and those that can write it to another one.
IN_PLACE = {
    "strip": lambda record, field, _: strip(record.get(field)),
    "lowercase": lambda record, field, _: F.lower(record.get(field)),
    "map_values": map_values, "fill_null": fill_null, "fill_from": fill_from,
}
TO_FIELD = {
    "cast": lambda record, field, action: _cast(record.get(field), action["to_type"]),
    "if_null_else": if_null_else, "concat_fields": concat_fields,
    "extract_from_list": from_list(_extract, lambda action: F.lit(action.get("default"))),
    "join_from_list": from_list(_join_list, lambda action: F.lit(None).cast("string")),
}


def apply_spec(df: DataFrame, spec, context: dict | None = None) -> DataFrame:
    """Apply an ordered spec of field actions; raises on unknown actions or fields."""
    record = _Record(df)
    for field, actions in spec:
        for action in actions:
            kind = action["type"]
            if kind == "add":
                if not record.has(field):
                    record.put(field, F.lit(None).cast(action.get("data_type", "string")))
                continue
            if not record.has(field):
                raise ValueError(f"{kind}: field {field!r} is not in the record")
            if kind in IN_PLACE:
                record.put(field, IN_PLACE[kind](record, field, action))
            elif kind in TO_FIELD:
                stays = action.get("to_type") == "datetime"
                record.put(field if stays else action.get("to", field), TO_FIELD[kind](record, field, action))
            elif kind == "lookup_from_dataframe":
                look_up(record, field, action, context or {})
            elif kind == "rename":
                if action["to"] != field:
                    record.rename(field, action["to"])
                field = action["to"]
            elif kind == "drop":
                record.drop(field)
                break
            else:
                raise ValueError(f"unknown transform action {kind!r}")
    return record.flush()
