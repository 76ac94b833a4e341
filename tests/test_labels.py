import pytest
from pyspark.sql import functions as F

from cardwatch.operators import cleaning
from cardwatch.sources import read_label_entries

# label documents made up for the tests, one per layout plus odd cases
DOCS = [
    (1, '{"target": {"11": "Yes", "3": 2, "11": "No", "x": [1], "n": null}, "meta": {"a": 1}}'),
    (2, '{"7": " YES ", "5.0": "2", "abc": 0, "7": true, "": "Yes"}'),
    (3, '[{"txn_id": 5, "FraudFlag": "1", "source": "api"}, {"txn_id": "6", "FraudFlag": 0},'
        ' {"txn_id": 7.0}, {"txn_id": 11, "FraudFlag": true}]'),
    (4, '{}'),
    (5, '[{"valid": 8, "label": "yes"}]'),
]


def _files(spark, docs):
    return spark.createDataFrame(docs, "file_id bigint, body string")


def test_entries_per_layout(spark):
    got = [tuple(r) for r in read_label_entries(_files(spark, DOCS))
           .orderBy("file_id", "position").collect()]
    assert got == [
        (1, 1, "wrapped", "11", '"No"'), (1, 2, "wrapped", "3", "2"),
        (1, 3, "wrapped", "x", "[1]"), (1, 4, "wrapped", "n", None),
        (2, 1, "flat", "7", "true"), (2, 2, "flat", "5.0", '"2"'), (2, 3, "flat", "abc", "0"),
        (2, 4, "flat", "", '"Yes"'),
        (3, 1, "records", "5", '"1"'), (3, 2, "records", "6", "0"), (3, 3, "records", "7.0", None),
        (3, 4, "records", "11", "true"),
        (5, 1, "records", "8", '"yes"'),
    ]


def test_clean_labels_first_valid_entry_wins(spark):
    got = {r.transaction_id: r.is_fraud for r in cleaning.clean_labels(_files(spark, DOCS)).collect()}
    # 11 is "No" in file 1 (last value of the repeated key), so file 3's true is a repeat
    # id 5 first appears in file 2 as key "5.0" with the text "2", which is false
    assert got == {11: False, 3: True, 7: True, 5: False, 6: False, 8: True}
    outcomes = sorted((r.file_id, r.position, r.outcome)
                      for r in cleaning.label_outcomes(cleaning.parsed_labels(_files(spark, DOCS))).collect())
    assert (1, 3, "invalid_id") in outcomes and (1, 4, "invalid_id") in outcomes
    assert (3, 3, "invalid_label") in outcomes and (3, 4, "duplicate") in outcomes
    assert (3, 1, "duplicate") in outcomes
    assert (2, 2, "kept") in outcomes and (2, 2 + 1, "invalid_id") in outcomes


def test_record_ids_stay_as_written(spark):
    # ids made up for the test; the same number in a text or a label is left alone
    ids = ["7.10", "1e2", "12345678901234567.25", "-3.0E+1", "8", '"9.50"', "12345678901234567890"]
    records = ", ".join(f'{{"note": "id 1.50, \\"2.50\\"", "txn_id": {i}, "fraud": 0.50}}' for i in ids)
    got = read_label_entries(_files(spark, [(1, f"[{records}]")])).orderBy("position").collect()
    assert [r.raw_id for r in got] == [i.strip('"') for i in ids]
    assert {r.raw_label for r in got} <= {"0.5", "0.50"}
    labels = {r.transaction_id: r.is_fraud for r in cleaning.clean_labels(_files(spark, [(1, f"[{records}]")])).collect()}
    assert labels == {i: True for i in (7, 100, 12345678901234567, -30, 8, 9)}


def test_scalar_root_is_an_error(spark):
    with pytest.raises(Exception, match="neither a JSON object nor an array"):
        read_label_entries(_files(spark, [(9, "42")])).collect()


def test_real_label_files_parse(spark, medium_dir):
    files = spark.read.parquet(f"{medium_dir}/fraud_label_files.parquet")
    entries = read_label_entries(files)
    layouts = {r.layout for r in entries.select("layout").distinct().collect()}
    assert layouts == {"wrapped", "flat", "records"}
    labels = cleaning.clean_labels(files)
    assert labels.count() == labels.select("transaction_id").distinct().count() > 0


@pytest.mark.parametrize("body", [
    '{"1": "Yes", "2":', '{"target": {"1": "Yes", "2":', '[{"id": 1, "fraud": "Yes"}, {"id":',
    '{"1": "Yes"} {"3": "Yes"}', '{"target": {"1": "Yes"}} x', '[{"id": 1, "fraud": 0}] [{"id": 2, "fraud": 0}]',
    '{"1": "Yes"}, {"3": "Yes"}', '{"1": "Yes"}] [{"3": "Yes"}', '{"1": "Yes"}}', '{"1": "Yes"}]', '[{"id": 1, "fraud": 0}]] [['])
def test_damaged_documents_are_errors(spark, body):
    # documents cut off or run together on purpose
    with pytest.raises(Exception, match="MALFORMED_RECORD|text after the JSON value"):
        read_label_entries(_files(spark, [(1, body)])).collect()


@pytest.mark.parametrize("start, end", [("{", "}"), ('{"target": {', "}}")])
def test_documents_beyond_the_size_of_a_variant(spark, start, end):
    label = F.concat(F.lit('": "'), F.repeat(F.lit("x"), 15_000_000), F.lit('"'))
    pairs = F.transform(F.sequence(F.lit(1), F.lit(10)), lambda i: F.concat(F.lit('"'), i.cast("string"), label))
    files = spark.range(1).select(F.lit(1).cast("bigint").alias("file_id"), F.concat(
        F.lit(start), F.array_join(pairs, ","), F.lit(end)).alias("body"))
    got = read_label_entries(files).select("raw_id").collect()
    assert [r.raw_id for r in got] == [str(i) for i in range(1, 11)]
