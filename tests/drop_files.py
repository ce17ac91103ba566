"""Helpers that write synthetic event and catalogue CSV files to drop folders."""

from pathlib import Path

from tests.awkward import LOG_HEADER


def log_line(user_id: int, day: str) -> str:
    """Return a CSV line for a play event on content 1000 at 10:00 on the given day."""
    return f"{user_id},1000,play,{day} 10:00:00,mobile,US,s{user_id}"


def write_day(root: Path, folder: str, lines: list[str]) -> None:
    """Write or overwrite a folder's event log, using CRLF line endings."""
    (root / folder).mkdir(parents=True, exist_ok=True)
    (root / folder / "events.csv").write_bytes(
        "\r\n".join([LOG_HEADER, *lines, ""]).encode()
    )


def write_drops(root: Path) -> Path:
    """Write event logs for March 1, 2 and 4, plus a catalogue file."""
    for day, user_ids in {
        "2024-03-01": [1, 2],
        "2024-03-02": [3],
        "2024-03-04": [4],
    }.items():
        write_day(root, day, [log_line(user_id, day) for user_id in user_ids])
    catalogue = (
        'content_id,title,category,length,artist\n1000,"Blue, ""live""",Jazz,180,Trio\n'
    )
    (root / "catalogue.csv").write_text(catalogue)
    return root
