from wxledger.llm.preferences import preference_records

SCHEMA = "pair_id long, chosen boolean, turn long, role string, text string, prompt string"


def records(spark, pairs):
    rows = [
        (pair_id, chosen, i, role, text, "clash")
        for pair_id, sides in pairs.items()
        for chosen, turns in sides.items()
        for i, (role, text) in enumerate(turns)
    ]
    return {r.pair_id: r for r in preference_records(spark.createDataFrame(rows, SCHEMA)).collect()}


def test_prompt_is_longest_common_prefix(spark):
    # Chat turns made up for the test.
    start = [("system", "Be brief."), ("user", "Hi"), ("assistant", "Hello."), ("user", "2+2?")]
    found = records(
        spark,
        {
            1: {True: [*start, ("assistant", "4")], False: [*start, ("assistant", "5"), ("user", "No.")]},
            2: {True: start, False: start[:2]},
            3: {True: [("user", "a")]},
            4: {True: [(None, None), ("user", "é")], False: [("", ""), ("user", "e")]},
            5: {True: [("user", "same"), ("assistant", "x")], False: [("assistant", "same"), ("assistant", "x")]},
        },
    )
    first = found[1]
    assert first.shared_turns == 4 and first.usable
    assert first.prompt == "".join(f"<|{role}|>\n{text}<|end|>\n" for role, text in start)
    assert [tuple(p) for p in first.chosen] == [("<|assistant|>\n", False), ("4<|end|>\n", True)]
    assert "".join(p.text for p in first.rejected) == "<|assistant|>\n5<|end|>\n<|user|>\nNo.<|end|>\n"
    assert [p.text for p in first.rejected if p.train] == ["5<|end|>\n"]
    assert found[2].shared_turns == 2 and found[2].rejected == [] and not found[2].usable
    assert found[3].shared_turns == 0 and found[3].prompt == "" and len(found[3].chosen) == 2
    assert found[4].shared_turns == 1
    assert found[5].shared_turns == 0 and found[5].usable


def test_repeated_turns_and_empty_table(spark):
    rows = [(7, c, 0, "user", "x", "") for c in (True, False, None)] * 2
    (row,) = preference_records(spark.createDataFrame(rows, SCHEMA)).collect()
    assert row.shared_turns == 2 and row.chosen == [] and len(row.rejected) == 4
    assert preference_records(spark.createDataFrame([], SCHEMA)).collect() == []
