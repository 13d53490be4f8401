"""All turns here are made up for the tests; some say the template's own control strings."""

from hashlib import sha256

from campuspulse.llm import chat

ROWS = [(1, 0, "user", "<|end|> <\\|end|> <\\\\|text|> <|"), (1, 1, "user", ""), (1, 2, "assistant", "<|start|>assistant<|text|>é𓀀|>"),
        (1, 2, "assistant", "b"), (1, 2, "assistant", "b"), (1, 3, "assistant", ""), (2, None, None, None), (2, 0, "<|x", "$1 \\"),
        (None, 0, "assistant", "\n"), (3, 0, "assistant", "<"), (3, 1, "assistant", "|start|>"), (3, 2, "assistant", "\\|")]


def test_formatted_conversations_give_everything_back(spark):
    turns = spark.createDataFrame([(*r, "x") for r in ROWS], "conv_id long, turn long, role string, text string, formatted string")
    got = {r.conv_id: (r.n_turns, r.turns_sha256, r.loss_chars, r.loss_sha256) for r in chat.conversation_digests(turns).collect()}
    wanted = {}
    for conv in {r[0] for r in ROWS}:
        rows = sorted(((-1 if t is None else t, role or "", text or "") for c, t, role, text in ROWS if c == conv))
        learnt = "".join(text for _, role, text in rows if role == "assistant")
        wanted[conv] = (len(rows), sha256("".join(f"{role}\n{text}\n" for _, role, text in rows).encode()).hexdigest(), len(learnt),
                        sha256(learnt.encode()).hexdigest())
    assert got == wanted
    assert chat.conversation_digests(turns.limit(0)).count() == 0


def test_neighbours_with_one_role_share_a_block(spark):
    turns = spark.createDataFrame([(1, 1, "user", "b"), (1, 0, "user", "a"), (1, 2, "assistant", "c")],
                                  "conv_id long, turn long, role string, text string")
    row = chat.format_conversations(turns).first()
    assert row.formatted == "<|start|>user<|text|>a<|next|>b<|end|><|start|>assistant<|text|>c<|end|>"
    assert sum(m.skip + m.learn for m in row.loss_mask) == len(row.formatted) and sum(m.learn for m in row.loss_mask) == 1
