from panelcast.llm.preferences import format_preferences

SCHEMA = "conv_id long, turn long, role string, text string, block string"


def turn(role, text):
    return f"<|im_start|>{role}\n{text}<|im_end|>\n"


def test_prompt_is_the_common_prefix(spark):
    # Made-up chat turns.
    chosen = [(1, 0, "user", "Hi"), (1, 1, "assistant", "Hello"), (1, 2, "user", "Add 2 and 2"), (1, 3, "assistant", "4"),
              (2, 0, "user", "Same"), (3, 0, "user", "Only here"), (4, 0, None, None), (4, 300, "assistant", "late")]
    rejected = [(1, 0, "user", "Hi"), (1, 1, "assistant", "Hello"), (1, 2, "user", "Add 2 and 2"), (1, 3, "assistant", "5"),
                (1, 4, "user", "No"), (2, 0, "user", "Same"), (4, 0, None, None), (4, 300, "assistant", "no"), (None, 0, "user", "x")]
    frame = lambda rows: spark.createDataFrame([(*r, "b") for r in rows + rows[:2]], SCHEMA)
    got = {(r["conv_id"], r["block"]): r for r in format_preferences(frame(chosen), frame(rejected)).collect()}
    one = got[1, 0]
    assert one["prompt"] == turn("user", "Hi") + turn("assistant", "Hello") + turn("user", "Add 2 and 2")
    assert one["chosen"] == turn("assistant", "4") and one["rejected"] == turn("assistant", "5") + turn("user", "No")
    cut = lambda text, spans: [text[s["start"]:s["start"] + s["length"]] for s in spans]
    assert cut(one["chosen"], one["chosen_trained"]) == ["4<|im_end|>"]
    assert cut(one["rejected"], one["rejected_trained"]) == ["5<|im_end|>"]
    assert (got[2, 0]["prompt"], got[2, 0]["chosen"], got[2, 0]["rejected"]) == (turn("user", "Same"), "", "")
    assert (got[3, 0]["prompt"], got[3, 0]["chosen"], got[3, 0]["rejected"]) == ("", turn("user", "Only here"), "")
    assert got[4, 0]["prompt"] == turn("unknown", "") and got[4, 1]["chosen"] == turn("assistant", "late")
    assert got[None, 0]["rejected"] == turn("user", "x") and got[None, 0]["prompt"] == ""
    assert format_preferences(frame(chosen).limit(0), frame(rejected).limit(0)).count() == 0
