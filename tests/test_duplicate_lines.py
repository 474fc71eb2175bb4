"""Raw records are compared by digests, in which only equal records agree."""

from harbourline.plans.audits import _record_digest


def test_digest_of_records(spark):
    # Made-up records.
    made = [{"a": "1", "b": None}, {"b": None, "a": "1"}, {"a": "1", "b": ""}, {"a": "1"}, {"a": '1","b":"'}]
    rows = spark.createDataFrame([(r,) for r in made], "payload map<string,string>")
    digests = [bytes(r[0]) for r in rows.select(_record_digest(rows["payload"])).collect()]
    assert digests[0] == digests[1]
    assert len(set(digests)) == 4 and {len(d) for d in digests} == {32}
