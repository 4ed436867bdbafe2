"""Edge-case rows for all three input tables. All text, including the corrupted lines, is synthetic test data."""

from __future__ import annotations

import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import FILLER, TABLES, TITLE, make_arrow_table, make_date_triple
from whenabouts import DEFAULTS
from whenabouts.sources import schemas

TITLES = [
    *(f"Page {i}" for i in range(25)),
    *(f"Page_{i}" for i in range(20, 45)),
    "",
    "Hot",
    "Hot",
    "Hot",
    '"Quoted", twice,',
    "Treaty in 1648",
    "a+b c",
    "50% off",
    "Caf\N{LATIN SMALL LETTER E WITH ACUTE}",
    "Cafe\N{COMBINING ACUTE ACCENT}",
    "\N{REPLACEMENT CHARACTER}",
    "\N{GOTHIC LETTER HWAIR}",
    "%FF",
    "Category:Wars",
]
ESCAPED_NAMES = "Caf%C3%A9 Caf%c3%a9 a+b%20c 50%_off 50%25_off %FF %EF%BF%BD Page%201 Page%2 %48ot".split()
NUMBERS = [
    "1",
    "3",
    "4",
    "14",
    "44",
    "45",
    "1648",
    "1900",
    "1902",
    "1905",
    "1910",
    "1945",
    "2000",
    "07",
    "0",
]
HUGE_NUMBERS = ["9" * 15, "1" + "0" * 15, "8" * 25]
DATE_FORMS = [
    "# BC ",
    "# BCE ",
    "# BC.",
    "# AD ",
    "# CE ",
    " AD #",
    "# May #",
    "# October #",
    "March #, #",
    "Apr #",
    "April #",
    "in #",
    "In #",
    " from # to ",
    "from # to ",
    " throughout #",
    "throughout #",
    "circa #",
    "Since #",
    " May #",
    "AD #",
    ", #",
    " (#). ",
    "#-#",
    " by #",
    " of #",
    "b. # c. # d. #",
    "after # Before #",
    " ",
    " siege ",
]
PLAIN_LINES = [
    "",
    "",
    "Plain Words and \N{GREEK CAPITAL LETTER OMEGA}mega words",
    FILLER,
    f"left{FILLER}right",
    f"see {TITLE} inline",
    "== History ==",
    " === In 1905 = ",
    "====",
    "== References ==",
    " ==References= ",
    "== references ==",
    "== References ==\t",
    "== References ==\N{LINE SEPARATOR}",
    "#redirect [[Hot]]",
    "[[Category:Wars]] [[Category:Wars|again]] [[Category:]] [[category:no]]",
    "[[File:x.png|see [[Hot]]]] [[|label]] [[]] [[#Top]] [[Nowhere]]",
    "1945\N{NO-BREAK SPACE}1900\x1c1900 1945s 3000 \N{FULLWIDTH DIGIT ONE}945",
]
MULTILINE_LINKS = [
    ["opens [[Hot|a label", "that ends]] here"],
    ["[[", "", "Page 3", "]] and [[Page", "4]]"],
    ["[[Category:Split|", "one", "two", "three]]"],
    ["[[never closed", "just text", "[broken]]"],
    ["stray ]] only"],
]


def random_date_line(rng: random.Random, numbers: list[str] = NUMBERS) -> str:
    """Concatenate random date formats to produce overlapping and ambiguous matches."""
    fragments = "".join(rng.choices(DATE_FORMS, k=rng.randint(1, 5))).split("#")
    return fragments[0] + "".join(
        rng.choice(numbers) + fragment for fragment in fragments[1:]
    )


def write_edge_case_tables(base_dir: str, output_dir: Path, seed: int = 7) -> None:
    """Copy the tables in ``base_dir`` to ``output_dir``, adding edge-case rows and randomising row order."""
    rng = random.Random(seed)
    extra_rows = {
        "dump_lines": _dump_rows(rng),
        "dump_chunks": _chunk_rows(rng),
        "infobox_triples": _triple_rows(rng),
    }
    for name, rows in extra_rows.items():
        extra = make_arrow_table(
            rows + rng.choices(rows, k=len(rows) // 10), TABLES[name]
        )
        combined = pa.concat_tables(
            [pq.read_table(f"{base_dir}/{name}.parquet").cast(extra.schema), extra]
        )
        pq.write_table(
            combined.take(rng.sample(range(len(combined)), len(combined))),
            output_dir / f"{name}.parquet",
        )
    bounds = [None, -(10**15), -3001, -44, 0, 1905, 1945, 3000, 10**15 - 1, 2**63 - 1]
    ranges = [(first, last) for first in bounds for last in bounds]
    pq.write_table(
        make_arrow_table(ranges * 2, schemas.YEAR_RANGES),
        output_dir / "year_searches.parquet",
    )


def _random_article(rng: random.Random) -> list[str]:
    padding = ["", " ", " ", "\N{IDEOGRAPHIC SPACE}", "\x1f", "\x85"]
    lines = [
        TITLE + rng.choice(padding) + rng.choice(TITLES) + rng.choice([*padding, TITLE])
    ]
    for _ in range(rng.choice([0, 1, 3, 6, 12])):
        candidates = [
            [random_date_line(rng)],
            [random_date_line(rng, HUGE_NUMBERS)],
            [rng.choice(PLAIN_LINES)],
            [f"[[ {rng.choice(TITLES)} {rng.choice(['', '', '|label', '#Anchor'])}]]"],
            rng.choice(MULTILINE_LINKS),
            rng.choice(
                [["#REDIRECT [[Hot]]"], ["#REDIRECT [[Hot]]", "== References =="]]
            ),
        ]
        lines += rng.choices(candidates, weights=[30, 2, 30, 12, 8, 2])[0]
    return lines


def _link_chain_lines() -> list[str]:
    """Build lines for long, cyclic and dangling redirect chains, plus a link chain ending in a dated page."""
    bodies = {f"Hop {i}": f"#REDIRECT [[Hop {i + 1}#Part]] [[Hot]]" for i in range(11)}
    bodies |= {f"Step {i}": f"[[Step {i + 1}]]" for i in range(4)}
    bodies |= {
        "Hop 11": "Built in 1200",
        "Step 4": "Sacked 390 BC again",
        "Self": "#REDIRECT [[Self]]",
        "Ping": "#REDIRECT [[Pong]]",
        "Pong": "#REDIRECT [[Ping]]",
        "Into loop": "[[Ping]] #REDIRECT",
        "No link": "#REDIRECT Hot",
        "To no link": "#REDIRECT [[No link]]",
        "Dead end": "#REDIRECT [[Nowhere]]",
    }
    return [
        line for title, body in bodies.items() for line in (f"{TITLE} {title}", body)
    ]


def _dump_rows(rng: random.Random) -> list[tuple]:
    """Generate rows from interleaved, out-of-order files. IDs start negative and have gaps to vary block boundaries."""
    shards = {
        name: [line for _ in range(60) for line in _random_article(rng)]
        for name in ("007", "2017-03-01", "odd")
    }
    shards["odd"] = [
        "in 1066",
        "#REDIRECT",
        "== References ==",
        *shards["odd"],
        *_link_chain_lines(),
    ]
    shards["odd-untitled"] = ["since 1066", "[[Hot]]"]
    files = []
    for shard, lines in shards.items():
        names = ["10", "9", "B", "a", "a-1", "a0", "b", "c", "d", "e"]
        offsets = sorted(rng.choices(range(len(lines)), k=len(names) - 2))
        offsets = [
            0,
            offsets[0],
            min(offsets[0] + 1, offsets[1]),
            *offsets[1:],
            len(lines),
        ]
        files += [
            (shard, name, lines[offsets[i] : offsets[i + 1]])
            for i, name in enumerate(names)
        ]

    rows, line_id = [], -2_000_000
    while files := [file for file in files if file[2]]:
        shard, name, lines = rng.choice(files)
        for _ in range(min(len(lines), rng.randint(1, 20))):
            line_id += rng.choice([1, 1, 2, 7, 40_000, 100_000])
            line = lines.pop(0)
            rows.append((line_id, shard, name, line or rng.choice(["", None])))
    return rows


def _chunk_rows(rng: random.Random) -> list[tuple]:
    midnight = datetime(2017, 3, 5, tzinfo=UTC)
    times = [
        None,
        midnight,
        midnight - timedelta(microseconds=1),
        datetime(1969, 12, 31, 23, 59, 59, 5, tzinfo=UTC),
    ]
    texts = [
        None,
        "",
        " \n\x1d",
        f"{TITLE}\n{TITLE}{FILLER}{TITLE} ",
        "text in 1905 before any marker",
    ]
    for _ in range(40):
        lines = [
            line for _ in range(rng.randint(1, 8)) for line in _random_article(rng)
        ]
        texts.append(rng.choice(["\n", "\n", "\n", "\r\n", "\r"]).join(lines))
    return [(i - 3, rng.choice(times), text) for i, text in enumerate(texts)]


def _triple_rows(rng: random.Random) -> list[tuple]:
    names = [title.replace(" ", "_") for title in TITLES]
    names += [*ESCAPED_NAMES, "Hop_0", "Hop_11", "Ping", "Step_2", "X_1900-01-01"]
    dates = "1900-01-01 1905-99-99 1910-01-01 1945-05-08 -0044-03-15 -0000-01-01 0004-01-01 12345-01-01".split()
    lines = [
        make_date_triple(rng.choice(names), rng.choice([*dates, "unknown", "1945-5-8"]))
        for _ in range(250)
    ]
    lines += [
        None,
        "",
        " ",
        f'_:blank {DEFAULTS.date_predicate} "1945-05-08" .',
        f"# {make_date_triple('Hot', dates[0])}",
    ]
    return [(rng.choice(["odd", "007"]), line) for line in lines]
