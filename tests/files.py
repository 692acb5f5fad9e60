"""Hand-written input files. All content, including the malformed lines, is synthetic test data."""

import json
from pathlib import Path

DEPOSIT_HEADER = "id,event_timestamp,user_id,amount,currency,tx_status"
SAMPLE_SOURCE_FILES = {
    "users.csv": ["user_id", "ana", "bo", "ana", "NA", "cy"],
    "deposit.csv": [
        DEPOSIT_HEADER,
        "1,2020-02-10 20:00:00-06:00,ana,10,mxn,complete",
        "2,2020-02-11 10:00:00,bo,,btc,failed",
        "",
        "3,2020-02-11 10:00:00,bo,5",
        '4,2020-02-11 10:00:00,"bo,5,mxn,complete',
        "5,2020-02-11 10:00:00,bo,5,mxn,complete,",
        "6,2020-02-11 10:00:00,bo,five,mxn,complete",
    ],
    "later/deposit.csv ": [
        "tx_status,currency,amount,note,user_id,event_timestamp,id",
        "complete,mxn,99,resent,ana,2020-02-11T00:00:00Z,1",
        "complete,mxn,3,,ana,2020-03-01T00:00:00Z,7",
    ],
    "withdrawal.csv": [
        DEPOSIT_HEADER + ",interface",
        '1,2020-02-11 11:00:00,dee,1,btc,complete,"web, ""beta"""',
    ],
    "event.csv": [
        "id,event_timestamp,user_id,event_name",
        "1,2020-02-11 09:00:00.000001,ana,2falogin",
        "2,2020-02-11 09:30:00,ana,logout",
        "3,,,login",
    ],
    "notes.txt": ["sent nightly"],
}


def write_files(output_dir: Path, files: dict[str, list[str]]) -> str:
    for name, lines in files.items():
        (output_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (output_dir / name).write_text("\n".join(lines) + "\n", encoding="utf-8")
    return str(output_dir)


def make_response_line(
    seq: int, captured_at: str, bid: float, ask: float = 100, book: str = "btc_mxn"
) -> str:
    body = json.dumps(
        {"payload": {"bids": [{"price": str(bid)}], "asks": [{"price": str(ask)}]}}
    )
    return json.dumps(
        {
            "seq": seq,
            "captured_at": captured_at,
            "book": book,
            "status": 200,
            "body": body,
        }
    )
