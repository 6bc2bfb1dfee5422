"""Boolean, phrase, prefix and proximity search with BM25 ranking.

A search is built from Python objects that compose with ``&`` (AND), ``|``
(OR) and ``-`` (NOT)::

    phrase("dano moral") & prefix("consumi") - term("material")

Each leaf turns into per-decision Column expressions over the folded token
arrays of the searchable fields: how often it occurs (for ranking) and whether
it occurs at all (for the document frequency).  The boolean structure becomes
one Column predicate, so matching a decision is a map-side filter with no
shuffle.  The corpus statistics that BM25 needs (number of decisions, mean
length, document frequency per unit) come from one global aggregate that the
query reads through scalar subqueries; Catalyst merges them into a single pass.

Ranking follows the classic BM25 with k1 = 1.2 and b = 0.75, negated so that
lower is better:

    rank = -SUM_u idf(u) * f * (k1 + 1) / (f + k1 * (1 - b + b * dl / avgdl))
    idf(u) = ln((N - n + 0.5) / (n + 0.5)), or 1e-6 when that is <= 0

A unit is a word, a phrase or a prefix (each counted as one unit), and a
proximity group contributes one unit per phrase, counting only occurrences that
satisfy the distance.  ``dl`` is the token count over all six fields even when
a leaf is limited to some fields.  The right side of NOT contributes nothing,
and an OR branch contributes only when it matches as a whole.
"""

from __future__ import annotations

import itertools
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acervo.functions.filters import decision_filter
from acervo.functions.text import query_tokens, tokens
from acervo.schema import DECISION_COLUMNS, INDEXED_FIELDS

K1 = 1.2
B = 0.75
IDF_FLOOR = 1e-6

_ids = itertools.count()


def _tok(field_name: str) -> str:
    return f"_tok_{field_name}"


# ---------------------------------------------------------------------------
# Word specs and position arrays
# ---------------------------------------------------------------------------
# A spec is ("t", word) for an exact token or ("p", stem) for a prefix.  For
# every field a query needs, one pass over its tokens keeps only the
# (token, position) pairs that satisfy some spec of the query; all unit
# arithmetic then works on these short per-spec position arrays.  No lambda
# refers to a column from outside, so nothing is re-evaluated per element.
#
# The expressions are written as SQL text and parsed once per column: query
# words are folded tokens (letters, digits and private-use characters only),
# so they are always safe inside single quotes.

def _spec_sql(spec, var: str) -> str:
    kind, w = spec
    if kind == "p":
        return f"startswith({var}, '{w}')"
    return f"{var} = '{w}'"


def _phrase_specs(words: tuple[str, ...], last_is_prefix: bool) -> list[tuple[str, str]]:
    return [("p" if (last_is_prefix and j == len(words) - 1) else "t", w) for j, w in enumerate(words)]


def _sum_sql(parts: list[str]) -> str:
    return "(" + " + ".join(parts or ["0"]) + ")"


# ---------------------------------------------------------------------------
# Query objects
# ---------------------------------------------------------------------------

class Query:
    """A search expression; combine with ``&``, ``|`` and ``-``."""

    def __and__(self, other: "Query") -> "Query":
        return And((self, other))

    def __or__(self, other: "Query") -> "Query":
        return Or((self, other))

    def __sub__(self, other: "Query") -> "Query":
        return Not(self, other)

    def leaves(self) -> list["Leaf"]:
        raise NotImplementedError

    def positive_leaves(self) -> list["Leaf"]:
        raise NotImplementedError

    def match(self, env: "_Env") -> Column:
        raise NotImplementedError

    def contribution(self, env: "_Env") -> Column:
        raise NotImplementedError


class Leaf(Query):
    fields: tuple[str, ...] | None

    def __init__(self) -> None:
        self.key = f"q{next(_ids)}"

    def field_names(self) -> tuple[str, ...]:
        return INDEXED_FIELDS if self.fields is None else self.fields

    def specs(self) -> list[tuple[str, str]]:
        raise NotImplementedError

    def n_units(self) -> int:
        return 1

    def units(self, env: "_Env") -> list[tuple[str, str]]:
        """(occurrence count, presence count) per unit, as SQL expressions."""
        raise NotImplementedError

    def leaves(self) -> list["Leaf"]:
        return [self]

    def positive_leaves(self) -> list["Leaf"]:
        return [self]

    def match(self, env: "_Env") -> Column:
        return env.unit_col(self, 0) > 0

    def contribution(self, env: "_Env") -> Column:
        return _sum([env.weight(self, i) for i in range(self.n_units())])


def _sum(cols: list[Column]) -> Column:
    out = cols[0]
    for c in cols[1:]:
        out = out + c
    return out


class Term(Leaf):
    def __init__(self, word: str, fields=None) -> None:
        super().__init__()
        toks = query_tokens(word)
        if len(toks) != 1:
            raise ValueError(f"a term must be one token, got {word!r}")
        self.word = toks[0]
        self.fields = None if fields is None else tuple(fields)

    def specs(self):
        return [("t", self.word)]

    def units(self, env):
        c = _sum_sql([f"size({env.positions(f, ('t', self.word))})" for f in self.field_names()])
        return [(c, c)]


class Prefix(Leaf):
    def __init__(self, stem: str, fields=None) -> None:
        super().__init__()
        toks = query_tokens(stem)
        if len(toks) != 1:
            raise ValueError(f"a prefix must be one token, got {stem!r}")
        self.stem = toks[0]
        self.fields = None if fields is None else tuple(fields)

    def specs(self):
        return [("p", self.stem)]

    def units(self, env):
        c = _sum_sql([f"size({env.positions(f, ('p', self.stem))})" for f in self.field_names()])
        return [(c, c)]


class Phrase(Leaf):
    """Consecutive tokens inside one field; ``prefix_last`` makes the last word a prefix."""

    def __init__(self, text: str, fields=None, prefix_last: bool = False, initial: bool = False) -> None:
        super().__init__()
        self.words = tuple(query_tokens(text))
        if not self.words:
            raise ValueError(f"empty phrase {text!r}")
        self.prefix_last = prefix_last
        self.initial = initial
        self.fields = None if fields is None else tuple(fields)

    def specs(self):
        return _phrase_specs(self.words, self.prefix_last)

    def starts(self, env, field_name: str) -> str:
        specs = self.specs()
        starts = env.positions(field_name, specs[0])
        for j in range(1, len(specs)):
            starts = f"array_intersect({starts}, transform({env.positions(field_name, specs[j])}, q -> q - {j}))"
        return starts

    def field_count(self, env, field_name: str) -> str:
        if self.initial:
            return f"cast(array_contains({self.starts(env, field_name)}, 0) as int)"
        return f"size({self.starts(env, field_name)})"

    def units(self, env):
        c = _sum_sql([self.field_count(env, f) for f in self.field_names()])
        return [(c, c)]


class Near(Leaf):
    """Phrases in one field, in any order, all in one window.

    A window ends where its last phrase starts; at most ``distance`` tokens lie between
    the end of any other phrase and that place.
    """

    def __init__(self, phrases, distance: int = 10, fields=None) -> None:
        super().__init__()
        self.phrases = tuple(p if isinstance(p, Phrase) else Phrase(p) for p in phrases)
        if len(self.phrases) < 2:
            raise ValueError("a proximity group needs at least two phrases")
        self.distance = int(distance)
        if self.distance < 0:
            raise ValueError("distance must not be negative")
        self.fields = None if fields is None else tuple(fields)

    def specs(self):
        return [sp for ph in self.phrases for sp in ph.specs()]

    def n_units(self) -> int:
        return len(self.phrases)

    def _last_starts(self, env, field_name: str, last: int) -> str:
        """Starts of phrase ``last`` with every other phrase at or before them and near enough."""
        starts = self.phrases[last].starts(env, field_name)
        for ph in (p for j, p in enumerate(self.phrases) if j != last):
            after = f"transform({ph.starts(env, field_name)}, q -> sequence(q, q + {len(ph.words) + self.distance}))"
            starts = f"array_intersect({starts}, flatten({after}))"
        return starts

    def _qualifying(self, env, field_name: str, idx: int) -> str:
        """How many occurrences of a phrase lie in a window that holds all phrases."""
        reach = len(self.phrases[idx].words) + self.distance
        inside = [self._last_starts(env, field_name, idx)]
        for last in (j for j in range(len(self.phrases)) if j != idx):
            before = f"transform({self._last_starts(env, field_name, last)}, w -> sequence(w - {reach}, w))"
            inside.append(f"array_intersect({self.phrases[idx].starts(env, field_name)}, flatten({before}))")
        return f"size(array_distinct(concat({', '.join(inside)})))"

    def units(self, env):
        out = []
        for i, ph in enumerate(self.phrases):
            score = _sum_sql([self._qualifying(env, f, i) for f in self.field_names()])
            presence = _sum_sql([ph.field_count(env, f) for f in self.field_names()])
            out.append((score, presence))
        return out


class And(Query):
    def __init__(self, children) -> None:
        flat = []
        for c in children:
            flat.extend(c.children if isinstance(c, And) else [c])
        self.children = tuple(flat)

    def leaves(self):
        return [lf for c in self.children for lf in c.leaves()]

    def positive_leaves(self):
        return [lf for c in self.children for lf in c.positive_leaves()]

    def match(self, env):
        cond = self.children[0].match(env)
        for c in self.children[1:]:
            cond = cond & c.match(env)
        return cond

    def contribution(self, env):
        return _sum([c.contribution(env) for c in self.children])


class Or(Query):
    def __init__(self, children) -> None:
        flat = []
        for c in children:
            flat.extend(c.children if isinstance(c, Or) else [c])
        self.children = tuple(flat)

    def leaves(self):
        return [lf for c in self.children for lf in c.leaves()]

    def positive_leaves(self):
        return [lf for c in self.children for lf in c.positive_leaves()]

    def match(self, env):
        cond = self.children[0].match(env)
        for c in self.children[1:]:
            cond = cond | c.match(env)
        return cond

    def contribution(self, env):
        return _sum([F.when(c.match(env), c.contribution(env)).otherwise(F.lit(0.0)) for c in self.children])


class Not(Query):
    def __init__(self, left: Query, right: Query) -> None:
        self.left = left
        self.right = right

    def leaves(self):
        return self.left.leaves() + self.right.leaves()

    def positive_leaves(self):
        return self.left.positive_leaves()

    def match(self, env):
        return self.left.match(env) & ~self.right.match(env)

    def contribution(self, env):
        return self.left.contribution(env)


# Convenience constructors -------------------------------------------------

def term(word: str, fields=None) -> Term:
    return Term(word, fields)


def prefix(stem: str, fields=None) -> Prefix:
    return Prefix(stem, fields)


def phrase(text: str, fields=None, prefix_last: bool = False) -> Phrase:
    return Phrase(text, fields, prefix_last)


def initial(text: str, fields=None) -> Phrase:
    return Phrase(text, fields, initial=True)


def near(*phrases, distance: int = 10, fields=None) -> Near:
    return Near(phrases, distance, fields)


def all_of(*words: str, fields=None) -> Query:
    q: Query = Term(words[0], fields)
    for w in words[1:]:
        q = q & Term(w, fields)
    return q


def any_of(*words: str, fields=None) -> Query:
    q: Query = Term(words[0], fields)
    for w in words[1:]:
        q = q | Term(w, fields)
    return q


# ---------------------------------------------------------------------------
# Compilation
# ---------------------------------------------------------------------------

@dataclass
class _Env:
    query: Query
    stats: dict | None = None

    def __post_init__(self) -> None:
        specs: dict[str, list[tuple[str, str]]] = {}
        for leaf in self.query.leaves():
            for f in leaf.field_names():
                for sp in leaf.specs():
                    if sp not in specs.setdefault(f, []):
                        specs[f].append(sp)
        self.specs = specs

    def hits_col(self, field_name: str) -> str:
        return f"_h_{field_name}"

    def hits(self, field_name: str) -> Column:
        """(t, p) structs of the tokens of one field that satisfy some spec of the query."""
        cond = " OR ".join(_spec_sql(sp, "s.t") for sp in self.specs[field_name])
        pairs = f"transform({_tok(field_name)}, (x, i) -> named_struct('t', x, 'p', i))"
        return F.expr(f"filter({pairs}, s -> {cond})")

    def positions(self, field_name: str, spec) -> str:
        return f"transform(filter({self.hits_col(field_name)}, h -> {_spec_sql(spec, 'h.t')}), h -> h.p)"

    def unit_col(self, leaf: Leaf, i: int) -> Column:
        return F.col(f"_f_{leaf.key}_{i}")

    def weight(self, leaf: Leaf, i: int) -> Column:
        assert self.stats is not None
        n_docs = F.lit(float(self.stats["_n_docs"]))
        avgdl = F.lit(float(self.stats["_avgdl"] or 0.0))
        n = F.lit(float(self.stats[f"_n_{leaf.key}_{i}"]))
        idf = F.log((n_docs - n + F.lit(0.5)) / (n + F.lit(0.5)))
        idf = F.when(idf <= 0, F.lit(IDF_FLOOR)).otherwise(idf)
        f = self.unit_col(leaf, i).cast("double")
        norm = F.lit(K1) * (F.lit(1 - B) + F.lit(B) * F.col("_dl") / avgdl)
        return idf * f * F.lit(K1 + 1) / (f + norm)


def tokenized(decisions: DataFrame, keep: list[str] | tuple[str, ...] = DECISION_COLUMNS) -> DataFrame:
    """Decisions with one folded token array per searchable field and ``_dl``."""
    toks = [tokens(F.col(f)).alias(_tok(f)) for f in INDEXED_FIELDS]
    df = decisions.select(*[F.col(c) for c in keep], *toks)
    dl = _sum([F.size(F.col(_tok(f))) for f in INDEXED_FIELDS]).cast("long")
    return df.withColumn("_dl", dl)


def _with_units(tok_df: DataFrame, query: Query, keep) -> tuple[DataFrame, _Env]:
    env = _Env(query)
    hit_cols = [env.hits(f).alias(env.hits_col(f)) for f in env.specs]
    df = tok_df.select(*[F.col(c) for c in keep], "_dl", *hit_cols)
    counts, presences = [], []
    for leaf in query.leaves():
        for i, (score_sql, presence_sql) in enumerate(leaf.units(env)):
            counts.append(F.expr(score_sql).alias(f"_f_{leaf.key}_{i}"))
            if presence_sql == score_sql:
                presences.append(F.col(f"_f_{leaf.key}_{i}").alias(f"_p_{leaf.key}_{i}"))
            else:
                counts.append(F.expr(presence_sql).alias(f"_p_{leaf.key}_{i}"))
                presences.append(F.col(f"_p_{leaf.key}_{i}"))
    # One generated row holds all counts: conditions on them stay above it, so the text under it is cut into
    # tokens once and not again for every condition.
    df = df.select(*[F.col(c) for c in keep], "_dl", F.inline(F.array(F.struct(*counts))))
    scores = [c for c in df.columns if c.startswith("_f_")]
    return df.select(*[F.col(c) for c in keep], "_dl", *scores, *presences), env


_FILTER_COLUMNS = ("ministro_relator", "sigla_classe", "data_decisao")


def _check(query: Query) -> None:
    if not query.positive_leaves():
        raise ValueError("a search needs at least one positive word, phrase or prefix")


def matches(decisions: DataFrame, query: Query, *, judge=None, klass=None, since=None,
            keep: tuple[str, ...] = DECISION_COLUMNS) -> DataFrame:
    """Decisions that match ``query`` and the metadata filters (``keep`` columns only)."""
    _check(query)
    filters = decision_filter(judge, klass, since)
    keep_all = tuple(dict.fromkeys([*keep, *_FILTER_COLUMNS])) if filters is not None else keep
    units_df, env = _with_units(tokenized(decisions, keep_all), query, keep_all)
    cond = query.match(env)
    if filters is not None:
        cond = cond & filters
    return units_df.where(cond).select(*keep)


def corpus_statistics(units_df: DataFrame, query: Query) -> DataFrame:
    """One row: decision count, mean length and document frequency of every unit."""
    aggs = [F.count(F.lit(1)).alias("_n_docs"), F.avg("_dl").alias("_avgdl")]
    for leaf in query.leaves():
        for i in range(leaf.n_units()):
            aggs.append(F.count(F.when(F.col(f"_p_{leaf.key}_{i}") > 0, True)).alias(f"_n_{leaf.key}_{i}"))
    return units_df.agg(*aggs)


def ranked_matches(decisions: DataFrame, query: Query, *, judge=None, klass=None, since=None,
                   keep: tuple[str, ...] = DECISION_COLUMNS) -> DataFrame:
    """Matching decisions with their BM25 ``rank`` (lower is better).

    The statistics always cover the whole corpus: filters narrow the result,
    never N, n or the mean length.  They are one aggregate row (decision count,
    mean length and one document frequency per unit), computed first by a
    map-side partial aggregation and then used as constants.

    The statistics pass reads only the text columns and the ranking pass is a plain
    filter and projection, so metadata filters reach the Parquet scan.  Nothing is kept
    between searches: each one sees the table as it is.
    """
    _check(query)
    filters = decision_filter(judge, klass, since)
    all_units, env = _with_units(tokenized(decisions, ("id",)), query, ("id",))
    env.stats = corpus_statistics(all_units, query).first().asDict()
    cond = query.match(env)
    keep_all = tuple(dict.fromkeys([*keep, *_FILTER_COLUMNS])) if filters is not None else keep
    if filters is not None:
        cond = cond & filters
    units_df, _ = _with_units(tokenized(decisions, keep_all), query, keep_all)
    hits = units_df.where(cond)
    return hits.select(*keep, (-query.contribution(env)).alias("rank"))


def top_by_relevance(ranked: DataFrame, limit: int | None = 20) -> DataFrame:
    """Best ranks first, ties by id; a negative or missing limit means no limit."""
    out = ranked.orderBy(F.col("rank").asc(), F.col("id").asc())
    return out.limit(limit) if limit is not None and limit >= 0 else out


def top_by_date(ranked: DataFrame, limit: int | None = 20) -> DataFrame:
    """Newest decision date first as text, NULL last, ties by id."""
    out = ranked.orderBy(F.col("data_decisao").desc_nulls_last(), F.col("id").asc())
    return out.limit(limit) if limit is not None and limit >= 0 else out



# ---------------------------------------------------------------------------
# Searching a stored index
# ---------------------------------------------------------------------------

class IndexSearcher:
    """Searches answered from stored index tables instead of the text.

    ``postings`` is (term, id, field, positions) written ordered by term, and
    ``info`` is (id, dl, orgao_julgador, sigla_classe, ministro_relator,
    data_decisao).  A search reads only the postings of its words - the term
    filter reaches the Parquet scan, and term-ordered files let it skip row
    groups - regroups them per decision into the same per-field hit arrays the
    text path builds, and evaluates the same unit expressions.  Decisions
    without any of the words never enter the plan.  The corpus size and mean
    length come from ``info``; document frequencies from the candidates, which
    hold every decision with an occurrence.
    """

    def __init__(self, postings: DataFrame, info: DataFrame) -> None:
        self.postings = postings
        self.info = info

    def _candidates(self, query: Query) -> tuple[DataFrame, _Env]:
        env = _Env(query)
        specs = {sp for sps in env.specs.values() for sp in sps}
        words = sorted(w for k, w in specs if k == "t")
        stems = sorted(w for k, w in specs if k == "p")
        cond = F.col("term").isin(*words) if words else F.lit(False)
        for stem in stems:
            cond = cond | F.col("term").startswith(stem)
        wanted = self.postings.where(cond & F.col("field").isin(*env.specs.keys()))
        occ = wanted.select("id", "field", F.explode("positions").alias("p"), F.col("term").alias("t"))
        # collect_list skips NULLs, so each field keeps only its own (term, position) pairs.
        hit_cols = [F.collect_list(F.when(F.col("field") == f, F.struct("t", "p"))).alias(env.hits_col(f))
                    for f in env.specs]
        per_doc = occ.groupBy("id").agg(*hit_cols)
        return per_doc, env

    def _units(self, query: Query, keep=("id",)) -> tuple[DataFrame, _Env]:
        per_doc, env = self._candidates(query)
        cols = []
        for leaf in query.leaves():
            for i, (score_sql, presence_sql) in enumerate(leaf.units(env)):
                cols.append(F.expr(score_sql).alias(f"_f_{leaf.key}_{i}"))
                cols.append(F.expr(presence_sql).alias(f"_p_{leaf.key}_{i}"))
        joined = per_doc.join(self.info, "id")
        return joined.select(*keep, "_dl" if "_dl" in joined.columns else F.col("dl").alias("_dl"), *cols), env

    def matches(self, query: Query, *, judge=None, klass=None, since=None) -> DataFrame:
        """(id, orgao_julgador, sigla_classe, ministro_relator, data_decisao) of the matching decisions."""
        _check(query)
        keep = ("id", "orgao_julgador", "sigla_classe", "ministro_relator", "data_decisao")
        units_df, env = self._units(query, keep)
        cond = query.match(env)
        filters = decision_filter(judge, klass, since)
        if filters is not None:
            cond = cond & filters
        return units_df.where(cond).select(*keep)

    def ranked(self, query: Query, *, judge=None, klass=None, since=None) -> DataFrame:
        """(id, data_decisao, rank) of the matching decisions; statistics over the whole corpus."""
        _check(query)
        keep = ("id", "orgao_julgador", "sigla_classe", "ministro_relator", "data_decisao")
        units_df, env = self._units(query, keep)
        corpus = self.info.agg(F.count(F.lit(1)).alias("_n_docs"), F.avg("dl").alias("_avgdl")).first()
        unit_aggs = [F.count(F.when(F.col(f"_p_{lf.key}_{i}") > 0, True)).alias(f"_n_{lf.key}_{i}")
                     for lf in query.leaves() for i in range(lf.n_units())]
        frequencies = units_df.agg(*unit_aggs).first() if unit_aggs else None
        env.stats = {**corpus.asDict(), **(frequencies.asDict() if frequencies else {})}
        cond = query.match(env)
        filters = decision_filter(judge, klass, since)
        if filters is not None:
            cond = cond & filters
        return units_df.where(cond).select("id", "data_decisao", (-query.contribution(env)).alias("rank"))
