"""Scripts whose statements span lines, against a scanner that reads them character by character."""

import random
import re

from ledgerline import jobs
from ledgerline.sources.statements import split_statements

# Made-up script text for the tests, with the awkward cases of comments, quotes and cut-off statements.
SCRIPT = """-- it's a script; nothing here
insert into provinces (province_id,
province_name) values ('01','UNO;
DOS -- TRES'); -- don't; stop
INSERT
 INTO provinces (province_id, province_name) values ('02','SEIS'); commit ; insert into towns (town_id) values ('1');
insert into provinces (province_id, province_name) values ('03','CUT
  Commit;

update provinces set province_name = 'x'; select 1 - 2 from dual
insert into articles (article_id, price, stock) values ('L''A', -- the price
2.25, 7);;
insert into invoices (invoice_id, invoice_date) values (7, to_date('02-08-1997',
'dd-mm-yyyy'));
insert into provinces (province_id, province_name) values ('04', 'NO END')
"""


def plain_statements(text):
    """Statements without comments, numbered from 1; commits and blank ones are left out."""
    found, open_text, quoted = [], "", False

    def close():
        nonlocal open_text
        bare = open_text.strip()
        if bare and not re.fullmatch(r"(?i)commit\s*;", bare):
            found.append(bare)
        open_text = ""

    for line in text.splitlines():
        if re.match(r"(?i)\s*(insert\s+into\b|commit\s*;)", line):
            close()
            quoted = False
        i = 0
        while i < len(line):
            if not quoted and line.startswith("--", i):
                break
            quoted ^= line[i] == "'"
            open_text += line[i]
            if line[i] == ";" and not quoted:
                close()
            i += 1
        open_text += "\n"
    close()
    return list(enumerate(found, 1))


def test_statements_match_a_plain_scanner(spark, tmp_path):
    rng = random.Random(6)
    parts = ["insert into t (a)\n", " values ('", "';", "--", "'", "x", "\n", "\n", ";", "commit;\n", "\ninsert into u", " - ", "''", "é"]
    texts = {"a.sql": SCRIPT, "b.sql": "", "c.sql": "commit;\n"}
    texts |= {f"r{i}.sql": "".join(rng.choice(parts) for _ in range(rng.randrange(200))) for i in range(12)}
    rows = [(name, n, line) for name, text in texts.items() for n, line in enumerate(text.splitlines(), 1)]
    rng.shuffle(rows)
    lines = spark.createDataFrame(rows, "script string, line_number long, line string")
    got = split_statements(lines, str(tmp_path / "work")).collect()
    squeezed = sorted((r.script, r.line_number, re.sub(r"[ \n]+", " ", r.line)) for r in got)
    assert squeezed == sorted((name, n, re.sub(r"[ \n]+", " ", s)) for name, text in texts.items() for n, s in plain_statements(text))


def test_scripts_load_from_files(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.sql").write_text(SCRIPT)
    got = {r.statement_number: r for r in jobs.load_multiline_scripts(spark, str(tmp_path / "in")).collect()}
    assert [n for n in sorted(got) if got[n].status == "accepted"] == [1, 2, 3, 7, 9] and sorted(got) == list(range(1, 11))
    assert got[1].row_values == ["01", "UNO;\nDOS -- TRES"] and got[7].row_values == ["L'A", None, "2.3", "7", None]
    assert got[9].row_values == ["7", "1997-08-02", None, None, None] and got[9].table_name == "invoices"
    assert got[4].table_name is None and got[4].row_values is None
