"""Decoding of wire messages into training records, with bad input set aside by reason.

A message line is a JSON object whose members are records keyed ``"0"``, ``"1"``, ...; each
record is an object with ``feature-0`` ... ``feature-(d-1)`` and ``label``. Decoding is two
stages of ``from_json`` into ``map<string, variant>``: the variant keeps every member exactly
(objects, bare numbers, strings, a bare NaN), so one odd record never loses its line.

Reasons, checked in this order:

* ``bad_message``: the line is not a JSON object (empty, null, an array, a bare value, text,
  cut-off JSON).
* ``bad_record``: a member that is not an object.
* ``bad_feature``: the ``feature-`` keys are not exactly ``feature-0`` .. ``feature-(d-1)``, or
  one of them holds something other than a finite number, a quoted number or true/false.
* ``bad_width``: d differs from the expected width W.
* ``bad_label``: the label is missing, null, NaN or not numeric.

Other keys are ignored. All of it is built-in column expressions: no Python runs per record.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorecast.functions.scaling import zscore_array

BAD_MESSAGE = "bad_message"
BAD_RECORD = "bad_record"
BAD_FEATURE = "bad_feature"
BAD_WIDTH = "bad_width"
BAD_LABEL = "bad_label"
RECORD_REASONS = (BAD_RECORD, BAD_FEATURE, BAD_WIDTH, BAD_LABEL)
DEFAULT_WIDTH = 57
_END = "end of line"
FEATURE_PREFIX = "feature-"


_NOT_FINITE = "(NaN|-?Infinity)"
#: A quoted text such as "5d" or "0x1p3": a number to Java, but not to a reader of JSON.
_ODD_TEXT = r'"\s*[+-]?(?:0[xX]|[0-9.][0-9.eE+-]*[dDfF]\s*")'


def decode_lines(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Add ``_members`` (map of member key to JSON variant), ``ok``, ``n_records`` and ``_odd_text``.

    ``ok`` is true when the whole line is one JSON object; ``n_records`` counts its distinct member
    keys and is null otherwise. Of a key that a record repeats, the last value counts. ``_odd_text``
    tells whether any text in the line is a number to Java only, so that its records need a closer look.
    """
    lines.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    strict = {"allowSingleQuotes": "false"}
    # The parser stops after the first value. As the first of two items of an array, a line with
    # anything after its object is a fault or moves the second item. Members are skipped here.
    framed = F.concat(F.lit("["), F.col(value_col), F.lit(f',{{"{_END}":0}}]'))
    items = F.from_json(framed, f"array<struct<`{_END}`:int>>", strict)
    odd_text = F.coalesce(F.col(value_col).rlike(_ODD_TEXT), F.lit(False))
    checked = computed_once(lines, {"_whole": F.get(items, F.lit(1)).getField(_END) == 0, "_odd_text": odd_text})
    members = F.when(F.col("_whole"), F.from_json(F.col(value_col), "map<string,variant>", strict))
    decoded = computed_once(checked, {"_members": members})
    distinct = computed_once(decoded, {"n_records": F.size(F.array_distinct(F.map_keys("_members"))).cast("int")})
    ok = F.col("_members").isNotNull()
    return distinct.drop("_whole").withColumn("ok", ok).withColumn("n_records", F.when(ok, F.col("n_records")))


def _last_position(keys: Column, key: Column) -> Column:
    return (F.size(keys) - F.array_position(F.reverse(keys), key)).cast("int")


def _exploded(decoded: DataFrame, explode: Callable[[str], Column]) -> DataFrame:
    """One row per member; of a repeated key the last member stays, with its own position.

    ``_first`` is the position of the line's first remaining member.
    """
    keys = F.when(F.size("_members") > F.col("n_records"), F.map_keys("_members"))
    # A line that is an object is known by its members; only others are copied to their row.
    lines = {"value": F.when(~F.col("ok"), F.col("value")).alias("value")} if "value" in decoded.columns else {}
    rows = decoded.withColumn("_repeats", keys).select(
        *[lines.get(c, F.col(c)) for c in decoded.columns if c != "_members"], "_repeats", explode("_members").alias("position", "record_key", "_member")
    )
    repeats = F.col("_repeats")
    first = F.array_min(F.transform(F.array_distinct(repeats), lambda key: _last_position(repeats, key)))
    kept = rows.filter(repeats.isNull() | (F.col("position") == _last_position(repeats, F.col("record_key"))))
    return kept.withColumn("_first", F.coalesce(first, F.lit(0))).drop("_repeats")


def explode_members(decoded: DataFrame) -> DataFrame:
    """One row per member of each object line: ``position``, ``record_key`` and ``_member``."""
    return _exploded(decoded.filter(F.col("ok")), F.posexplode).drop("_first")


def member_json(member: Column) -> Column:
    """JSON text of a member.

    Spark's writer quotes non-finite numbers. Those of a record are restored to the bare tokens that
    the producer wrote, while texts such as "NaN" keep their quotes.
    """
    text = F.to_json(member)
    entries = F.map_entries(F.call_function("try_variant_get", member, F.lit("$"), F.lit("map<string,variant>")))
    fields = F.transform(entries, lambda e: F.concat(F.regexp_extract(F.to_json(F.array(e["key"])), r"(?s)^\[(.*)\]$", 1), F.lit(":"), _value_json(e["value"])))
    record = F.concat(F.lit("{"), F.array_join(fields, ","), F.lit("}"))
    return F.when(text.rlike(f'"{_NOT_FINITE}"'), F.coalesce(record, _value_json(member))).otherwise(text)


def _value_json(value: Column) -> Column:
    """JSON text of a field; a field without a value is null."""
    text = F.coalesce(F.to_json(value), F.lit("null"))
    return F.when(F.schema_of_variant(value).isin("DOUBLE", "FLOAT"), F.regexp_replace(text, f'^"{_NOT_FINITE}"$', "$1")).otherwise(text)


def _finite(x: Column) -> Column:
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))


def _all_finite(numbers: Column) -> Column:
    """True if no number is null, NaN or infinite. A search is null, not false, among nulls."""
    return ~F.array_contains(numbers, float("nan")) & ~F.array_contains(numbers, float("inf")) & ~F.array_contains(numbers, float("-inf"))


def _has_java_suffix(text: Column) -> Column:
    return text.rlike(r"(?i)([0-9.][df]\s*$|^\s*[+-]?0x)")


def computed_once(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Add ``columns``, each evaluated once per row.

    The values come out of a one-element ``inline`` generator, so the optimizer cannot copy
    their (large) expressions into later filters and projections.
    """
    keep = [c for c in df.columns if c not in columns]
    return df.select(*keep, F.inline(F.array(F.struct(*[v.alias(k) for k, v in columns.items()]))))


def extract_records(members: DataFrame, width: int | Column = DEFAULT_WIDTH, keep_unlabelled: bool = False) -> DataFrame:
    """Add ``d``, ``features``, ``label`` and ``reason`` (null when accepted) to member rows.

    ``width`` is the expected feature count: a number, or a column when it varies per row.
    Rejected records have null features and label; with ``keep_unlabelled``, those rejected only for
    their label have their features.

    With a fixed width, a record is first cast to a map of doubles. If its keys are those of a record of any
    width up to twice the expected one and all features are finite, they are only counted and put in order.
    Other records are looked at value by value, which also decides the reason.
    """
    odd_text = F.col("_odd_text") if "_odd_text" in members.columns else F.to_json("_member").rlike(_ODD_TEXT)
    if isinstance(width, Column):
        out = computed_once(members, {"_plain": F.lit(None).cast("array<double>")})
    else:
        names = [f"{FEATURE_PREFIX}{j}" for j in range(2 * int(width) + 1)]
        keys = [[*sorted(names[:d]), "label"] for d in range(len(names))]
        by_width = F.split(F.lit(";".join(map(",".join, keys))), ";")
        out = computed_once(members, {"_numbers": F.when(~odd_text, F.expr("try_variant_get(_member, '$', 'map<string,double>')"))})
        # Texts with as many names are equal only if all names are.
        expected = F.array_join(F.map_keys("_numbers"), ",") == F.get(by_width, F.size("_numbers") - 1)
        values = F.map_values("_numbers")
        out = computed_once(out, {"_values": F.when(expected, F.slice(values, 1, F.size(values) - 1))}).drop("_numbers")
        in_order = F.array(*[F.get(F.col("_values"), keys[int(width)].index(name)) for name in names[: int(width)]]).cast("array<double>")
        ordered = F.when(F.size("_values") == int(width), in_order).otherwise(F.col("_values"))
        out = computed_once(out, {"_plain": F.when(_all_finite(F.col("_values")), ordered)}).drop("_values")
    plain = F.col("_plain").isNotNull()
    out = computed_once(out, {"_rec": F.when(~plain, F.expr("try_variant_get(_member, '$', 'map<string,variant>')"))})
    d = F.size(F.filter(F.map_keys("_rec"), lambda k: k.startswith(FEATURE_PREFIX))).cast("int")
    # A width column may be ``d`` itself, so it is looked up after this.
    out = computed_once(out, {"d": d if isinstance(width, Column) else F.when(plain, F.size("_plain")).otherwise(d)})
    raw = F.transform(
        F.array_repeat(F.lit(0), F.coalesce(F.col("d"), F.lit(0))),
        lambda _, i: F.try_element_at(F.col("_rec"), F.concat(F.lit(FEATURE_PREFIX), i.cast("string"))),
    )
    # Numbers, quoted numbers and true/false (1.0/0.0) cast to double; anything else is null.
    # A text such as "5d" is a number to Java but not to a reader of JSON.
    checked = F.transform(
        raw,
        lambda x: F.when(~_has_java_suffix(F.call_function("try_variant_get", x, F.lit("$"), F.lit("string"))), F.call_function("try_variant_get", x, F.lit("$"), F.lit("double"))),
    )
    label_text = F.expr("try_variant_get(_member, '$.label', 'string')")
    out = computed_once(out, {"_vals": F.when(plain, F.col("_plain")).otherwise(checked), "_label_text": label_text})
    out = computed_once(out, {"_feature_ok": plain | F.forall(F.col("_vals"), _finite)})
    label_value = F.when(~_has_java_suffix(F.col("_label_text")), F.col("_label_text").try_cast("double"))
    reason = (
        F.when(~plain & F.col("_rec").isNull(), F.lit(BAD_RECORD))
        .when(~F.col("_feature_ok"), F.lit(BAD_FEATURE))
        .when(F.col("d") != width, F.lit(BAD_WIDTH))
        .when(~F.coalesce(_finite(label_value), F.lit(False)) | F.col("_label_text").isin("true", "false"), F.lit(BAD_LABEL))
    )
    out = computed_once(out, {"reason": reason, "_label_value": label_value})
    accepted = F.col("reason").isNull()
    has_features = accepted | (F.col("reason") == BAD_LABEL) if keep_unlabelled else accepted
    out = out.withColumn("features", F.when(has_features, F.col("_vals"))).withColumn("label", F.when(accepted, F.col("_label_value")))
    return out.drop("_rec", "_odd_text", "_vals", "_plain", "_label_text", "_label_value", "_feature_ok")


def parse_records(lines: DataFrame, width: int | Column = DEFAULT_WIDTH, keep_unlabelled: bool = False) -> DataFrame:
    """Decode, explode and extract: one row per member of an object line, with its reason."""
    return extract_records(explode_members(decode_lines(lines)), width, keep_unlabelled)


def accepted(records: DataFrame) -> DataFrame:
    return records.filter(F.col("reason").isNull())


def rejected(lines: DataFrame, width: int | Column = DEFAULT_WIDTH, keep: Sequence[str] = ()) -> DataFrame:
    """Every rejected line (``record_key`` null, ``raw`` the line) and rejected record
    (``raw`` its JSON text), with ``reason``."""
    outcomes = parse_outcomes(lines, width)
    return outcomes.filter(F.col("reason").isNotNull()).select(*keep, "record_key", "reason", "raw")


def parse_outcomes(lines: DataFrame, width: int | Column = DEFAULT_WIDTH, keep_empty_lines: bool = False) -> DataFrame:
    """Every record and every bad line in one pass, with ``reason`` and ``raw``.

    Records carry ``record_key``, ``features`` and ``label`` (when accepted) or the JSON text of
    the rejected record in ``raw``; a line that is not a JSON object gives one row with
    ``reason`` bad_message, a null ``record_key`` and the line as ``raw``. With
    ``keep_empty_lines``, an object line without members (``{}``) also gives one row, with
    null ``record_key`` and ``reason``, so that every line has at least one row and
    ``is_first_row_of_line`` counts lines. ``position`` counts from the line's first record. The variant columns are dropped, so the result can
    be cached or written as is.
    """
    decoded = decode_lines(lines)
    exploded = _exploded(decoded, F.posexplode_outer).withColumn("position", F.col("position") - F.col("_first")).drop("_first")
    if not keep_empty_lines:
        exploded = exploded.filter(~F.col("ok") | F.col("record_key").isNotNull())
    records = extract_records(exploded, width)
    bad_line = ~F.col("ok")
    no_member = F.col("record_key").isNull()
    out = records.withColumn(
        "reason", F.when(bad_line, F.lit(BAD_MESSAGE)).when(no_member, F.lit(None).cast("string")).otherwise(F.col("reason"))
    ).withColumn(
        "raw",
        F.when(bad_line, F.col("value")).when(F.col("reason").isNotNull(), member_json(F.col("_member"))),
    )
    return out.drop("_member", "ok", "n_records", "value")


def is_first_row_of_line(outcomes: DataFrame | None = None) -> Column:
    """True on exactly one row per line of ``parse_outcomes(..., keep_empty_lines=True)``."""
    return F.col("position").isNull() | (F.col("position") == 0)


def is_record(outcomes: DataFrame | None = None) -> Column:
    """True on rows that are members of object lines."""
    return F.col("record_key").isNotNull()


def zero_fill(records: DataFrame, width: int) -> DataFrame:
    """Replace each rejected record by ``width`` zeros and label 0.0, flagged ``zeroed``."""
    bad = F.col("reason").isNotNull()
    return (
        records.withColumn("zeroed", bad)
        .withColumn("features", F.when(bad, F.array_repeat(F.lit(0.0), width)).otherwise(F.col("features")))
        .withColumn("label", F.when(bad, F.lit(0.0)).otherwise(F.col("label")))
    )


def scale_records(records: DataFrame, means: Sequence[float], stds: Sequence[float]) -> DataFrame:
    """Z-score the features of accepted records with fixed statistics."""
    return records.withColumn("features", zscore_array(F.col("features"), means, stds))
