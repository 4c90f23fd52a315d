"""Cleaning and splitting of sensor messages, on hand-built odd rows."""

from __future__ import annotations

from gatehouse.operators import clean
from gatehouse.options import LoadOptions
from tests.helpers import message, message_rows

AQ = "?g/m^3|PM1|PM2.5|PM10"


def _one(df, col):
    return [r[col] for r in df.orderBy("delivery_id", "msg_pos").collect()]


def test_trailing_trim_prefix_rules(spark):
    msgs = [
        message(sensorName="AV - x", rawData="1%2c2%7c0"),
        message(sensorName="x - AV", rawData="1%2c2%7c0"),
        message(sensorName="av - short", rawData="18.9"),
        message(sensorName=" AV - leading space", rawData="1%2c2%7c0"),
        message(sensorName=None, rawData="1%2c2%7c0"),
        message(sensorName="AV - null raw", rawData=None),
    ]
    out = clean.trailing_trim(message_rows(spark, msgs), ["av"])
    assert _one(out, "rawData") == ["1%2c2", "1%2c2%7c0", "", "1%2c2%7c0", "1%2c2%7c0", None]


def test_trailing_trim_empty_prefix_list_changes_nothing(spark):
    out = clean.trailing_trim(message_rows(spark, [message(sensorName="AV - x", rawData="1%2c2%7c0")]), [])
    assert _one(out, "rawData") == ["1%2c2%7c0"]


def test_air_quality_repair(spark):
    msgs = [
        message(plotLabels=AQ, rawData="5%7c9%7c2", dataValue="2|5|9", dataType="Micrograms|Micrograms|Micrograms"),
        message(plotLabels="µg/m^3|PM1|PM2.5|PM10", rawData="5%7c9%7c2", dataValue="2|5|9",
                dataType="Micrograms|Micrograms|Micrograms"),
        message(plotLabels=AQ, rawData="5%7c9%7c2%7c7", dataValue="2|5|9"),
        message(plotLabels=AQ, rawData="5%7c9", dataValue="2|5"),
    ]
    out = clean.air_quality_repair(message_rows(spark, msgs), [AQ]).orderBy("msg_pos").collect()
    assert (out[0].rawData, out[0].dataValue) == ("0%7c2%7c5%7c9", "0|2|5|9")
    assert out[0].dataType == "Micrograms|Micrograms|Micrograms|Micrograms"
    # The micro-sign label does not match the default: only the type widens.
    assert (out[1].rawData, out[1].dataValue) == ("5%7c9%7c2", "2|5|9")
    assert out[1].dataType == "Micrograms|Micrograms|Micrograms|Micrograms"
    assert out[2].rawData == "0%7c2%7c5%7c9"
    assert out[3].rawData is None


def test_air_quality_repair_with_both_label_forms(spark):
    labels = [AQ, "µg/m^3|PM1|PM2.5|PM10"]
    msgs = [message(plotLabels="µg/m^3|PM1|PM2.5|PM10", rawData="5%7c9%7c2", dataValue="2|5|9")]
    out = clean.air_quality_repair(message_rows(spark, msgs), labels).first()
    assert (out.rawData, out.dataValue) == ("0%7c2%7c5%7c9", "0|2|5|9")


def test_zip_explode_alignment_and_padding(spark):
    msgs = [
        message(rawData="a%2cb|c", dataValue="x", dataType="t", plotValues="p", plotLabels="l"),
        message(rawData="a|", dataValue="1", dataType="t", plotValues="p", plotLabels="l"),
        message(rawData="a%7Cb,c", dataValue="", dataType="", plotValues="", plotLabels=""),
    ]
    out = clean.zip_explode(message_rows(spark, msgs)).orderBy("msg_pos", "token_pos").collect()
    got = [(r.msg_pos, r.token_pos, r.rawData, r.dataValue, r.dataType) for r in out]
    assert got == [
        (0, 0, "a", "x", "t"), (0, 1, "b", "", ""), (0, 2, "c", "", ""),
        (1, 0, "a", "1", "t"), (1, 1, "", "", ""),
        (2, 0, "a%7Cb,c", "", ""),
    ]


def test_zip_explode_row_count_is_longest_list(spark):
    msgs = [message(rawData="1|2|3|4|5|6", dataValue="1", dataType="a|b", plotValues="", plotLabels="x%7cy%2cz")]
    out = clean.zip_explode(message_rows(spark, msgs))
    assert out.count() == 6
    assert {r.sensorName for r in out.collect()} == {msgs[0]["sensorName"]}


def test_pending_flag_recode(spark):
    msgs = [message(pendingChange=v) for v in ["False", "True", "true", None, " True"]]
    out = clean.pending_flag_recode(message_rows(spark, msgs))
    assert _one(out, "pendingChange") == ["0", "1", "true", None, " True"]


def test_typed_projection(spark):
    rows = message_rows(spark, [
        message(dataMessageGUID="0F8FAD5B-D9CB-469F-A165-70867728950E", plotValues="6.01428571428571",
                signalStrength="NaN", voltage="2.5", batteryLevel="", pendingChange="1",
                plotLabels="A label that is much longer than twenty"),
    ])
    out = clean.typed_projection(rows, LoadOptions()).first()
    assert out.dataMessageGUID == "0f8fad5b-d9cb-469f-a165-70867728950e"
    assert out.plotValue == "6.01428571"
    assert out.signalStrength is None and out.voltage == 2.5 and out.batteryLevel is None
    assert out.pendingChange is True
    assert out.plotLabel == "A label that is much"
    assert str(out.messageDate) == "2026-04-25 20:37:31"


def test_cleaning_plan_has_no_python_udf(spark):
    rows = message_rows(spark, [message()])
    plan = clean.typed_projection(clean.clean_messages(rows, LoadOptions()), LoadOptions())._jdf \
        .queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
