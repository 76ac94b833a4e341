"""Fraud label documents: one JSON document per row, flattened to entries.

Three layouts occur, detected per document:

* ``wrapped`` - an object whose first value is an object, e.g.
  ``{"target": {"11": "Yes"}, "meta": {...}}``; the inner object is used and
  the other root keys are ignored;
* ``flat`` - any other object, ``{"11": "Yes", "12": 0}``: each key is an id;
* ``records`` - an array of objects, ``[{"txn_id": 11, "FraudFlag": 1}]``: the id
  field is the first field (in document order) whose name contains ``id`` in
  any case, else the first field; the label field is the first containing
  ``fraud``, else the second.

A repeated object key keeps its first position and takes its last value. A
document whose root is a scalar, or is not JSON, is an error.

The parsing is done with Spark's JSON and variant expressions, row by row, so
documents are spread over tasks and never pass through one process whole.
Each document becomes an array of entries in its own row, then ``inline``
turns that array into rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from cardwatch.config import apply_session_defaults
from cardwatch.functions.parsing import has_rewritten_numbers, parse_json, quote_numbers

LABEL_ENTRY_COLUMNS = [
    ("file_id", "bigint"), ("position", "int"), ("layout", "string"),
    ("raw_id", "string"), ("raw_label", "string"),
]


#: A JSON object whose first key's value starts with "{" (an object).
_FIRST_VALUE_IS_OBJECT = r'^\s*\{\s*"(?:[^"\\]|\\.)*"\s*:\s*\{'


def _variant_text(v):
    """Compact JSON text of a variant value; null for JSON null or absence."""
    return F.when(v.isNotNull() & ~F.is_variant_null(v), F.to_json(v))


def _without_repeats(pairs):
    """A parsed JSON object in which a repeated key has its first place and last value."""
    return F.transform_keys(pairs, lambda key, value: key)


def read_label_entries(label_files: DataFrame, keep_values: bool = False,
                       carry=()) -> DataFrame:
    """One row per parsed entry of every document in ``label_files``.

    Input columns: ``file_id`` and ``body`` (the JSON text). Output columns:
    ``file_id, position, layout, raw_id, raw_label``; ``position`` is 1-based
    within the document and ``raw_label`` is the label as compact JSON text.
    With ``keep_values`` the label is also kept as a variant column ``label_value``;
    columns named in ``carry`` (such as an arrival time) are passed through.

    Each document is parsed a fixed number of times, never once per entry. Only
    single values become variants, so a document may be as long as a text can be.
    A document that is cut off or has text after its JSON value is an error.
    """
    spark = label_files.sparkSession
    apply_session_defaults(spark)
    carry = list(carry)
    docs = label_files.select("file_id", "body", *carry)
    # Parsing is CPU work per document: spread few, large partitions over all cores.
    cores = spark.sparkContext.defaultParallelism
    if not docs.isStreaming and docs.rdd.getNumPartitions() < cores:
        docs = docs.repartition(cores, "file_id")
    # The root kind is the first character; an object's first value is an object
    # when its first key is followed by "{". Neither needs a parse of the body.
    first_char = F.regexp_extract("body", r"^\s*(.)", 1)
    wrapped = F.col("body").rlike(_FIRST_VALUE_IS_OBJECT)
    not_json = F.raise_error(F.concat(
        F.lit("label document "), F.col("file_id").cast("string"),
        F.lit(" is neither a JSON object nor an array")))
    layout = (F.when(first_char == "[", "records")
              .when((first_char == "{") & wrapped, "wrapped")
              .when(first_char == "{", "flat")
              .otherwise(not_json))
    docs = docs.withColumn("layout", layout)

    # Objects: each key of the chosen object is an id.
    root = F.map_values(_without_repeats(parse_json("body", "map<string,string>")))
    docs = docs.withColumn("_object", F.when(F.col("layout") == "wrapped", F.try_element_at(root, F.lit(1)))
                           .when(F.col("layout") == "flat", F.col("body")))
    pairs = F.map_entries(_without_repeats(parse_json("_object", "map<string,variant>")))
    object_entries = F.transform(pairs, lambda pair, i: F.struct(
        (i + 1).alias("position"), pair["key"].alias("raw_id"), pair["value"].alias("label_value")))

    # Arrays of records: fields are chosen once per document, in first-seen order.
    docs = docs.withColumn("_records", F.when(F.col("layout") == "records", parse_json("body", "array<string>")))
    # the same records for their ids, which stay as written
    docs = docs.withColumn("_id_records", F.when((F.col("layout") == "records") & has_rewritten_numbers(F.col("body")),
                                                 parse_json(quote_numbers(F.col("body")), "array<string>"))
                           .otherwise(F.col("_records")))
    fields = F.array_distinct(F.flatten(F.transform(
        "_records",
        lambda r: F.coalesce(F.json_object_keys(r), F.array().cast("array<string>")))))
    docs = docs.withColumn("_fields", fields)
    id_field = F.coalesce(
        F.try_element_at(F.filter("_fields", lambda f: F.lower(f).contains("id")), F.lit(1)),
        F.try_element_at("_fields", F.lit(1)))
    label_field = F.coalesce(
        F.try_element_at(F.filter("_fields", lambda f: F.lower(f).contains("fraud")), F.lit(1)),
        F.try_element_at("_fields", F.lit(2)))
    docs = docs.withColumn("_id_field", id_field).withColumn("_label_field", label_field)

    def record_entry(record, i):
        texts = _without_repeats(F.from_json(F.col("_id_records")[i], "map<string,string>"))
        values = _without_repeats(F.from_json(record, "map<string,variant>"))
        return F.struct(
            (i + 1).alias("position"),
            F.try_element_at(texts, F.col("_id_field")).alias("raw_id"),
            F.try_element_at(values, F.col("_label_field")).alias("label_value"))

    record_entries = F.transform("_records", record_entry)
    entries = F.when(F.col("layout") == "records", record_entries).otherwise(object_entries)
    flat = (docs.select("file_id", *carry, "layout", F.inline(entries))
            .withColumn("raw_label", _variant_text(F.col("label_value"))))
    cols = ["file_id", F.col("position").cast("int").alias("position"), "layout",
            "raw_id", "raw_label"]
    if keep_values:
        cols.append("label_value")
    return flat.select(*cols, *carry)
