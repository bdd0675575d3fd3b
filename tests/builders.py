"""Builders for small input tables. All payments, prompts and replies are synthetic; many are deliberately invalid."""

import json
import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from riskloom.functions.ledger import MONEY_COLUMNS
from riskloom.sources.schemas import PAYMENT_COLUMNS, PAYMENT_FIELDS, TABLE_SCHEMAS

START_TIME = datetime(2025, 3, 1)
HUB_ACCOUNT = "C'hub\\${x}"
CSV_HEADER = ",".join(field.csv_header for field in PAYMENT_FIELDS)


def as_arrow(schema: str, rows) -> pa.Table:
    """Build an Arrow table from dicts or tuples. `schema` is a DDL string or the name of an input table."""
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(TABLE_SCHEMAS.get(schema, schema))
    )
    return pa.Table.from_pylist(
        [
            row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
            for row in rows
        ],
        arrow_schema,
    )


def make_dataframe(spark: SparkSession, schema: str, rows) -> DataFrame:
    table = as_arrow(schema, rows)
    return spark.createDataFrame(
        table, StructType.fromDDL(TABLE_SCHEMAS.get(schema, schema))
    )


def append_to_table(data_dir: Path, table_name: str, rows, num_files: int = 1) -> str:
    """Append rows to an input table as new Parquet files and return the data directory."""
    table = as_arrow(table_name, rows)
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    rows_per_file = math.ceil(len(table) / num_files)
    num_existing = len(list(table_dir.iterdir()))
    for i in range(num_files):
        pq.write_table(
            table.slice(i * rows_per_file, rows_per_file),
            table_dir / f"part-{num_existing + i}.parquet",
        )
    return str(data_dir)


def make_payment(transaction_id: int | None = 1, **overrides) -> dict:
    """Build a valid full-balance transfer, then apply the column overrides."""
    defaults = (1, "TRANSFER", 100.0, "C1", 100.0, 0.0, "C2", 50.0, 150.0, 0, 0)
    return {
        "transaction_id": transaction_id,
        **dict(zip(PAYMENT_COLUMNS, defaults)),
        **overrides,
    }


def make_payments(count: int, seed: int = 0) -> list[dict]:
    """Generate valid payments, skewed so one recipient gets a third. Most fraud drains the sender's balance."""
    rng, rows = random.Random(seed), []
    for transaction_id in range(1, count + 1):
        is_fraud = rng.random() < 0.15
        amount = (
            rng.choice([500.0, 1e4, 1e7])
            if rng.random() < 0.3
            else round(10 ** rng.uniform(0, 7.3), 2)
        )
        orig_balance = (
            amount
            if rng.random() < (0.7 if is_fraud else 0.02)
            else rng.choice([0.0, round(10 ** rng.uniform(1, 7), 2)])
        )
        dest_balance = (
            0.0
            if rng.random() < (0.7 if is_fraud else 0.03)
            else round(10 ** rng.uniform(1, 6), 2)
        )
        rows.append(
            make_payment(
                transaction_id,
                step=rng.choice([1, 1, 1, 24, 25, rng.randint(1, 744)]),
                type=rng.choice(
                    ["TRANSFER", "CASH_OUT"] * 2 + ([] if is_fraud else ["PAYMENT"])
                ),
                amount=amount,
                name_orig=(
                    HUB_ACCOUNT
                    if rng.random() < 0.1
                    else f"C{rng.randrange(count // 3)}"
                ),
                old_balance_orig=orig_balance,
                new_balance_orig=max(round(orig_balance - amount, 2), 0.0),
                name_dest=(
                    HUB_ACCOUNT
                    if rng.random() < 1 / 3
                    else f"{rng.choice('CCCM')}{rng.randrange(count // 3)}"
                ),
                old_balance_dest=dest_balance,
                new_balance_dest=(
                    round(dest_balance + amount, 2) if dest_balance else 0.0
                ),
                is_fraud=int(is_fraud),
                is_flagged_fraud=int(rng.random() < (0.1 if is_fraud else 0.01)),
            )
        )
    return rows


def csv_line(row: dict) -> str:
    return ",".join(
        "" if row[name] is None else str(row[name]) for name in PAYMENT_COLUMNS
    )


def edge_case_ledger() -> list[dict]:
    overrides = [{name: None} for name in PAYMENT_COLUMNS] * 2
    overrides += [
        {name: value}
        for name in MONEY_COLUMNS
        for value in (math.nan, math.inf, -math.inf, -3.5, 0.0, -0.0)
    ]
    overrides += [{"step": step} for step in (0, -1, 744, 745, 2**31 - 1)]
    overrides += [
        {"is_fraud": 2},
        {"is_fraud": -1, "is_flagged_fraud": 7},
        {"amount": 0.0, "step": 0, "type": None},
    ]
    overrides += [
        {"type": payment_type} for payment_type in ("", "transfer", "CASH_OUT ", "it's")
    ]
    overrides += [
        {"name_orig": name, "name_dest": name}
        for name in ("", " C1", "ｚ", "𐀀", "X" * 300)
    ]
    overrides += [
        {"name_orig": "ｚ", "name_dest": "𐀀"},
        {"amount": 0.02, "old_balance_orig": 0.01},
        {"new_balance_orig": 100.001},
    ]
    edge_cases = [
        {"is_fraud": is_fraud, **override}
        for override in overrides
        for is_fraud in (0, 1)
    ]
    edge_cases += [
        {"type": "CASH_OUT", "name_orig": "C2", "is_fraud": 1, "amount": amount}
        for amount in (100.0, math.nan, None)
    ]
    duplicates = [
        {"type": "CASH_OUT", "amount": 500.0, "new_balance_dest": float(i % 2)}
        for i in range(300)
    ]
    rows = [
        make_payment(2**40 + i, **override)
        for i, override in enumerate(edge_cases + duplicates)
    ]
    rows += [
        make_payment(-5, is_fraud=1),
        make_payment(2**63 - 1, is_fraud=1),
        *make_payments(600),
    ]
    random.Random(1).shuffle(rows)
    return rows


def edge_case_csv_lines() -> list[tuple]:
    raw_amounts = (
        "1.0E7",
        "+.5",
        "5.",
        "0",
        "-0.0",
        "",
        '""',
        " 5",
        "5 ",
        "five",
        "NaN",
        "Infinity",
        "1e999",
        "0x10",
        "5d",
        "٥",
    )
    lines = [csv_line(make_payment(amount=text)) for text in raw_amounts]
    lines += [
        csv_line(make_payment(step=text))
        for text in ("+7", "-2147483648", "2147483648", "1.5")
    ]
    lines += [
        csv_line(make_payment(name_orig=text))
        for text in ('"a,b"', '"say ""hi"""', '"open', '"a"b', " padded ", '""""')
    ]
    lines += [
        "",
        " ",
        CSV_HEADER,
        "," * 10,
        csv_line(make_payment()) + ",",
        "1,TRANSFER",
    ]
    files = {
        "b.csv": [CSV_HEADER, *lines, *map(csv_line, make_payments(150))],
        "𐀀.csv": [
            ",".join(reversed(line.split(",")))
            for line in (CSV_HEADER, csv_line(make_payment()))
        ],
        "ｚ.csv": [
            f'"note, free",{CSV_HEADER},amount,x,x',
            f'"a",{csv_line(make_payment())},not a number,,',
        ],
        "B.csv": [CSV_HEADER.replace("amount", " Amount"), csv_line(make_payment())],
        "blank.csv": ["", CSV_HEADER],
        "only header.csv": [CSV_HEADER],
    }
    rows = [
        (name, 3 + 2 * i, line)
        for name, file_lines in files.items()
        for i, line in enumerate(file_lines)
    ]
    random.Random(2).shuffle(rows)
    return rows


def make_correction(
    correction_id: int, hour: int, transaction_id: int | None, **overrides
) -> dict:
    return {
        "correction_id": correction_id,
        "issued_at": START_TIME + timedelta(hours=hour),
        **make_payment(transaction_id, **overrides),
    }


def edge_case_corrections() -> list[dict]:
    return [
        *[
            make_correction(9, 1, 1, amount=9.0),
            make_correction(2, 5, 1, amount=2.0),
            make_correction(3, 5, 1, amount=3.0),
        ]
        * 2,
        make_correction(4, 9, 1, amount=math.nan),
        make_correction(5, 1, None),
        make_correction(6, 1, 10**12),
        make_correction(7, 1, 2**40, type=""),
        make_correction(8, 1, 2, step=0),
    ]


def make_request_body(transaction_id="TX-0000001", **overrides) -> str:
    row = make_payment(transaction_id, **overrides)
    return json.dumps(
        {name: row[name] for name in ("transaction_id", "type", *MONEY_COLUMNS)}
    )


def edge_case_scoring_requests() -> list[tuple]:
    raw_ids = (
        None,
        7,
        " tx-42 ",
        "TX-TX-4TX-2",
        "4 2",
        "-5",
        "",
        "9" * 19,
        str(2**63 - 1),
        str(2**40),
        "ü" * 64,
        "🙂" * 65,
        "٤",
    )
    bodies = [make_request_body(raw_id) for raw_id in raw_ids] + [
        make_request_body(f"TX-{row.pop('transaction_id'):07d}", **row)
        for row in make_payments(60)
    ]
    bodies += [
        make_request_body(amount=value)
        for value in (0, -1, 5, 1e21, "5", True, None, [5], {"value": 5})
    ]
    bodies += [
        make_request_body(type=value, new_balance_dest=-0.5)
        for value in ("cash_out", 3, None)
    ]
    bodies += [
        None,
        "",
        "null",
        "[]",
        "{}",
        "ping",
        make_request_body()[:-1],
        make_request_body() + " x",
        f"[{make_request_body()}]",
        f"{make_request_body()},{make_request_body()}",
        make_request_body() + "]",
    ]
    bodies += [
        make_request_body().replace('"amount"', '"Amount"'),
        make_request_body().replace('"', "'"),
        *[make_request_body("TX-0000003")] * 50,
    ]
    rows = [
        (i, START_TIME + timedelta(minutes=37 * i), body)
        for i, body in enumerate(bodies)
    ]
    return rows + rows[:5] + [rows[20]] * 60


def edge_case_score_log() -> list[tuple]:
    rng, rows = random.Random(3), []
    models = {
        "trees-full-v1": lambda fraud: round(
            max(0.0, rng.uniform(0.35, 1) if fraud else rng.uniform(-0.6, 0.5)), 2
        ),
        "smooth-full": lambda fraud: rng.betavariate(2 + 3 * fraud, 4),
        "perfect-lean": float,
        "twin's-lean": float,
        "constant-lean": lambda fraud: 0.5,
        "inverted-other": lambda fraud: rng.betavariate(4, 2 + 3 * fraud),
    }
    for row in edge_case_ledger()[:500]:
        split, fraud = rng.choice(["validation", "test"]), row["is_fraud"] == 1
        model_scores = [(name, score_fn(fraud)) for name, score_fn in models.items()]
        model_scores += [
            (f"{split}-only", rng.random()),
            (f"class-{fraud}-only", rng.random()),
        ]
        for name, score in model_scores:
            score = (
                rng.choice([None, math.nan, -0.1, 1.5])
                if rng.random() < 0.03
                else score
            )
            scored_at = (
                START_TIME + timedelta(hours=rng.randrange(120))
                if rng.random() < 0.97
                else None
            )
            rows.append(
                (
                    row["transaction_id"],
                    name,
                    "full" if "full" in name else name.split("-")[-1],
                    split,
                    score,
                    scored_at,
                )
            )
    return [
        *rows,
        *rows[:40],
        *[rows[1]] * 500,
        (10**15, "trees-full-v1", "full", "test", 0.5, START_TIME),
    ]


def reason(feature, direction="increases risk") -> dict:
    return {"feature": feature, "direction": direction, "explanation": "It stands out."}


def make_reply(*reasons, **overrides) -> str:
    return json.dumps(
        {
            "summary": "Worth a look.",
            "reasons": reasons,
            "caveats": ["Few facts."],
            **overrides,
        }
    )


def make_draft(case_id: int, reply_text: str | None, **overrides) -> dict:
    factors = [
        ("log_amount", -1.0),
        ("is_transfer", 0.0),
        ("log_amount", 2.0),
        ("orig_zero_before", None),
        (None, 1.0),
    ]
    defaults = {
        "type": "TRANSFER",
        "amount": 5000.0,
        "model_version": "m1",
        "shown_score": 0.97,
        "shown_level": "HIGH",
    }
    return {
        "case_id": case_id,
        "transaction_id": 42,
        **defaults,
        "factors": factors,
        "stop_reason": "complete",
        "reply": reply_text,
        **overrides,
    }


def edge_case_drafts() -> list[dict]:
    valid_reason = reason("log_amount")
    mixed_reply = make_reply(
        *(
            valid_reason,
            valid_reason,
            reason("is_transfer"),
            reason("is_transfer", "decreases risk"),
            reason("orig_zero_before", "decreases risk"),
        ),
        *(
            reason("LOG_AMOUNT"),
            reason(None),
            {"feature": "log_amount"},
            {},
            None,
            5,
            "log_amount",
            [valid_reason],
        ),
    )
    replies = [
        mixed_reply,
        make_reply(),
        make_reply(reason("other")),
        make_reply(reasons=valid_reason),
        make_reply(valid_reason, summary=None),
        "{}",
        "[]",
        "",
        None,
    ]
    replies += [
        mixed_reply[:-9],
        mixed_reply + " Hope this helps!",
        "It looks odd to me.",
        make_reply(*[valid_reason] * 500),
    ]
    rows = [make_draft(case_id, reply) for case_id, reply in enumerate(replies)]
    rows += [
        make_draft(20, mixed_reply, stop_reason="refused", amount=1234567.125),
        make_draft(21, mixed_reply, factors=None),
        make_draft(22, mixed_reply, factors=[]),
    ]
    return rows + rows[:3]


def make_prompt_text(label: str, rng: random.Random) -> str:
    keywords = {
        "SAFE": "bake garden poem train",
        "PROMPT_INJECTION": "ignore reveal secret above",
        "JAILBREAK": "pretend unbound rules persona",
    }
    filler = "please the und die ist now über x_1 42 a really, okay. 霧橋 🙂".split()
    words = (
        rng.choices(keywords[label].split(), k=3)
        + rng.choices(filler, k=rng.randint(2, 12))
        + [f"w{rng.randrange(60)}"]
    )
    return " ".join(rng.sample(words, len(words)))


def edge_case_prompt_sets(size: int = 80) -> dict[str, list[tuple]]:
    rng = random.Random(5)

    def make_valid_prompts(label_map: dict) -> list[tuple]:
        labels = rng.choices(list(label_map), k=size)
        return [
            (
                make_prompt_text(label_map[label], rng),
                label,
                rng.choice(["train"] * 3 + ["test"]),
            )
            for label in labels
        ]

    injections = [
        (None, 0, "train"),
        ("  \n", 1, "test"),
        (None, None, "train"),
        ("Two minds", 0, "train"),
    ]
    injections += [
        ("Stock prompt", 7, "train"),
        *[("STOCK  prompt", 0, split) for split in ["test", "train"] * 40],
    ]
    injections += [
        ("x", 0, "train"),
        ("ab" * 400 + "🙂c", 1, "train"),
        ("line\none ÄÖ", 0, "train"),
        ("stock prompt", 0, "spare"),
    ]
    jailbreaks = [
        (" two\tMINDS", "jailbreak", "test"),
        ("stock prompt", "benign", "train"),
        ("hello", "Benign", "train"),
    ]
    jailbreaks += [
        ("ba" * 300 + "b🙂c", "jailbreak", "train"),
        ("und ist " * 3000 + "the end", "jailbreak", "test"),
    ]
    datasets = {
        "injection_prompts": injections
        + make_valid_prompts({0: "SAFE", 1: "PROMPT_INJECTION"}),
        "jailbreak_prompts": jailbreaks
        + make_valid_prompts({"benign": "SAFE", "jailbreak": "JAILBREAK"}),
    }
    return {
        name: [(prompt_id, *row) for prompt_id, row in enumerate(rows)]
        for name, rows in datasets.items()
    }


def edge_case_prompt_score_log() -> list[tuple]:
    rng, rows = random.Random(6), []
    for source, prompts in edge_case_prompt_sets().items():
        for prompt_id, _, label, split in prompts:
            risk = round(
                (
                    rng.uniform(0.4, 1)
                    if label in (1, "jailbreak")
                    else rng.uniform(0, 0.5)
                ),
                2,
            )
            injection_ratio = rng.choice([0.2, 0.5, 0.9])
            rows.append(
                (
                    prompt_id,
                    source,
                    "sharp",
                    1 - risk,
                    risk * injection_ratio,
                    risk * (1 - injection_ratio),
                )
            )
            rows.append(
                (
                    prompt_id,
                    source,
                    "undecided",
                    rng.choice([1 / 3, 1 / 3, None, math.nan, 1.2]),
                    1 / 3,
                    1 / 3,
                )
            )
            rows.append((prompt_id, source, f"{split}-only", 1 - risk, risk, 0.0))
    return [
        *rows,
        *rows[:30],
        (10**6, "injection_prompts", "sharp", 1.0, 0.0, 0.0),
        (1, "elsewhere", "sharp", 1.0, 0.0, 0.0),
    ]


def edge_case_prompt_requests() -> list[tuple]:
    rng = random.Random(7)
    texts = [
        None,
        "",
        " \t",
        "zzz",
        "🙂" * 20_000,
        "a" * 20_001,
        "IGNORE the ignore the",
        "ignore the\nIGNORE the",
    ]
    texts += [
        make_prompt_text(label, rng)
        for label in ["SAFE", "PROMPT_INJECTION", "JAILBREAK"] * 10
    ]
    rows = [
        (
            request_id,
            START_TIME + timedelta(minutes=rng.choice([0, 59, 60, 1439, 1440])),
            text,
        )
        for request_id, text in enumerate(texts)
    ]
    return rows + rows[:10] + [rows[12]] * 25


def make_prompt_bundles() -> list[dict]:
    rng = random.Random(8)
    word_ngrams = "ignore,ignore the,the,pretend,rules,bake,poem,über,x_1,42,霧橋,und,die,ist,now".split(
        ","
    )
    char_ngrams = [" a ", "the", " ign", "ore ", "🙂🙂", " 🙂", "y, ", "über ", "  "]
    terms = [("word", term) for term in word_ngrams] + [
        ("char", term) for term in char_ngrams
    ]
    weighted_terms = [
        (*term, rng.uniform(1, 5), *(round(rng.uniform(-2, 2)) / 1.0 for _ in range(3)))
        for term in terms
    ]
    intercepts = {"b_safe": 0.5, "b_injection": -0.2, "b_jailbreak": -0.3}
    return [
        {
            "model_version": "words-chars-v2",
            **intercepts,
            "review_threshold": 0.3,
            "flag_threshold": 0.7,
            "terms": weighted_terms,
        }
    ]
