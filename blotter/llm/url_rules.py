"""URL filters by a sorted array of rule digests.

Rules are (host, path prefix) strings with a verdict. Their 64-bit xxhash keys are sorted into one
file that Spark hands to every executor, where tasks memory-map it. Each url gives the strings that
a rule for it could have; their keys are searched by vectorised bisection, and the stored string is
compared before a hit counts, so colliding digests never judge a url.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterable

import numpy as np
import xxhash
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession

from blotter.llm.arrow import with_computed
from blotter.sources.files import read_table

# The largest rule file that is sent to executors; some twenty million rules.
MAX_FILE_BYTES = 1 << 30
# One public-records crawl's rules: (host, path prefix, verdict).
CRAWL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def split_url(url: str | None) -> tuple[str, str]:
    """Host (A-Z lower-cased) and path; both empty for null or a url without ``://``."""
    _, mark, rest = (url or "").partition("://")
    if not mark:
        return "", ""
    rest = rest.partition("#")[0].partition("?")[0]
    host, slash, path = rest.partition("/")
    return host.encode().lower().decode(), slash + path


def write_rules(rules: Iterable[tuple[str, str, str]], path: str) -> None:
    """The index file: a header, sorted keys, offsets, verdicts, and the rules' strings."""
    kept = {host + rule_path: (verdict == "allow", len(rule_path)) for host, rule_path, verdict in rules}
    texts = sorted(kept, key=lambda t: (xxhash.xxh64_intdigest(t), t))
    raw = [t.encode() for t in texts]
    keys = np.array([xxhash.xxh64_intdigest(t) for t in texts], "<u8")
    offsets = np.concatenate([[0], np.cumsum([len(r) for r in raw])]).astype("<u8")
    lengths = np.array(sorted({kept[t][1] for t in texts}), "<u8")
    head = np.array([len(texts), len(lengths)], "<u8")
    allowed = bytes(kept[t][0] for t in texts)
    size = 8 * (2 + len(lengths) + len(keys) + len(offsets)) + len(allowed) + int(offsets[-1])
    if size > MAX_FILE_BYTES:
        raise ValueError(f"the rules take {size} bytes, more than the {MAX_FILE_BYTES} that executors are sent; split them by host and filter in turn")
    with open(path, "wb") as out:
        for part in (head, lengths, keys, offsets):
            out.write(part.tobytes())
        out.write(allowed + b"".join(raw))


class RuleIndex:
    """Judges urls by a memory-mapped rule file."""

    def __init__(self, path: str):
        data = np.memmap(path, np.uint8, "r")
        n, k = data[:16].view("<u8").tolist()
        cuts = np.cumsum([16, 8 * k, 8 * n, 8 * (n + 1), n])
        self.lengths = data[cuts[0] : cuts[1]].view("<u8").tolist()
        self.keys = data[cuts[1] : cuts[2]].view("<u8")
        self.offsets = data[cuts[2] : cuts[3]].view("<u8")
        self.allowed, self.text = data[cuts[3] : cuts[4]], data[cuts[4] :]

    def candidates(self, host: str, path: str) -> list[str]:
        """Every rule string that could fit, longest first: the host and its parents, with path prefixes of lengths in use."""
        parents, at = [host] if host else [], host.find(".")
        while at >= 0:
            parents.append(host[at + 1 :])
            at = host.find(".", at + 1)
        found = {p + path[:k] for p in parents if p for k in self.lengths if k <= len(path)}
        return sorted(found, key=lambda t: (-len(t), t))

    def judge(self, urls: list[str | None], default: str) -> list[list]:
        split = [split_url(u) for u in urls]
        tried = [self.candidates(*s) for s in split]
        flat = [t for c in tried for t in c]
        owner = np.repeat(np.arange(len(urls)), [len(c) for c in tried])
        rules: list[str | None] = [None] * len(urls)
        verdicts = [default] * len(urls)
        if flat and len(self.keys):
            keys = np.fromiter(map(xxhash.xxh64_intdigest, flat), np.uint64, len(flat))
            at = np.searchsorted(self.keys, keys)
            hits = np.flatnonzero(self.keys[np.minimum(at, len(self.keys) - 1)] == keys)
            for i in hits[::-1]:  # the longest of a url comes last and stays
                j = int(at[i])
                while j < len(self.keys) and self.keys[j] == keys[i]:
                    if self.text[int(self.offsets[j]) : int(self.offsets[j + 1])].tobytes() == flat[i].encode():
                        rules[owner[i]], verdicts[owner[i]] = flat[i], "allow" if self.allowed[j] else "block"
                    j += 1
        return [[h for h, _ in split], [p for _, p in split], rules, verdicts]


def judge_urls(df: DataFrame, rules: Iterable[tuple[str, str, str]], url: str = "url", default: str = "allow") -> DataFrame:
    """``df`` with ``host``, ``path``, the deciding ``rule`` and its ``verdict``.

    A rule fits its host and all subdomains where the url's path starts with the rule's; the longest
    rule wins, and ``default`` holds where none fits. Null urls and those without ``://`` have an
    empty host and path and fit no rule. Of rules given twice the last counts. Columns of the same
    names are replaced; every row stays.
    """
    name = f"rules-{uuid.uuid4().hex}"
    folder = tempfile.mkdtemp(dir=SparkFiles.getRootDirectory())  # goes with the session; executors fetch the file when they start
    write_rules(rules, os.path.join(folder, name))
    df.sparkSession.sparkContext.addFile(os.path.join(folder, name))

    def make():
        index = RuleIndex(SparkFiles.get(name))
        return lambda urls: index.judge(urls, default)

    return with_computed(df, url, "host string, path string, rule string, verdict string", make)


def page_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Host, path, rule and verdict of every crawled page's url under the crawl's rules."""
    pages = read_table(spark, sf_dir, "pages").select("page_id", "url")
    return judge_urls(pages, CRAWL_RULES).select("page_id", "host", "path", "rule", "verdict")
