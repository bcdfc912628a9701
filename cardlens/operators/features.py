"""Declarative feature specs and their batched execution on Spark.

A ``Feature`` names its inputs, a chain of operators and its outputs.  An
operator is either a column function ``(*Column) -> Column | tuple`` (any
callable, evaluated inside the projection) or a *frame operator* that needs
the whole frame: ``Count``, ``FirstSeen``, ``GroupStat`` and ``TargetMean``.

Write modes: ``emit`` (the default) writes the output table only, so later
steps still read the raw column; ``stage`` writes the working table only;
``both`` does both.  A repeated output name overwrites the earlier one.

Frame operators are not run one by one.  They are queued and flushed in
batches: all statistics on the same key become one ``groupBy(key).agg(...)``
joined back once, and all label codes share one long-format ranking pass.
A batch ends only when a step reads a column that a queued operator has not
produced yet; the working frame is then materialised (``cut_lineage``) so
plans stay small however many batches a recipe needs.
"""

from __future__ import annotations

import itertools
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlens.operators.encoders import first_seen_codes
from cardlens.session import cut_lineage

MODES = ("emit", "stage", "both")
_PLAIN = re.compile(r"^Column<'([^'.`]+)'>$")


class FrameOp:
    """An operator that needs the whole frame (fitted on it), not just the row."""

    arity: int = 1


@dataclass(frozen=True)
class Count(FrameOp):
    """Rows of the frame sharing the value; NULL gives NULL (frequency encoding)."""

    arity: int = 1


@dataclass(frozen=True)
class FirstSeen(FrameOp):
    """Dense codes in first-appearance order under ``order_by``; NULL gives NULL."""

    order_by: tuple[str, ...] = ("split", "TransactionID")
    arity: int = 1


_AGGS: dict[str, Callable[[Column], Column]] = {
    "mean": F.avg,
    "std": F.stddev_samp,
    "nunique": F.count_distinct,
    "min": F.min,
    "max": F.max,
    "sum": F.sum,
    "count": F.count,
}


@dataclass(frozen=True)
class GroupStat(FrameOp):
    """Statistic of the first input within groups of the second (a column name); NULL key gives NULL."""

    agg: str | Callable[[Column], Column] = "mean"
    arity: int = 2

    def aggregate(self, value: Column) -> Column:
        fn = _AGGS[self.agg] if isinstance(self.agg, str) else self.agg
        return fn(value)


@dataclass(frozen=True)
class TargetMean(FrameOp):
    """Mean ``target`` per value over the rows selected by the SQL predicate ``fit`` (own label included)."""

    target: str = "isFraud"
    fit: str | None = None
    arity: int = 1


@dataclass(frozen=True)
class Feature:
    """``src`` -> ``ops`` -> ``dst`` with an optional output cast and categorical tag."""

    src: str | Sequence[str]
    ops: Callable | FrameOp | Sequence[Callable | FrameOp] = ()
    dst: str | Sequence[str] | None = None
    cast: str | None = None
    mode: str = "emit"
    categorical: bool = False

    def sources(self) -> list[str]:
        return [self.src] if isinstance(self.src, str) else list(self.src)

    def targets(self) -> list[str]:
        if self.dst is None:
            return self.sources()
        return [self.dst] if isinstance(self.dst, str) else list(self.dst)

    def chain(self) -> list:
        if isinstance(self.ops, (list, tuple)):
            return list(self.ops)
        return [self.ops]


def keep(*names: str) -> list[Feature]:
    """Pass-through features (the identity operator)."""
    return [Feature(n) for n in names]


def fill(value: float = -1, first_only: bool = False) -> Callable[..., Column | tuple]:
    """Column operator replacing NULL by ``value`` in every input (or only the first, e.g. not a group key)."""

    def op(*cols: Column):
        out = tuple(F.coalesce(c, F.lit(value)) if i == 0 or not first_only else c for i, c in enumerate(cols))
        return out[0] if len(out) == 1 else out

    return op


@dataclass
class _Pending:
    kind: str  # "agg" or "label"
    key: str | None
    expr: Column | None
    value_col: str | None
    out: str
    order_by: tuple[str, ...] = ()


@dataclass
class FeatureRun:
    """Executes specs over one frame; see the module docstring."""

    frame: DataFrame
    key: str
    cut: bool = True
    work: DataFrame = field(init=False)
    base: DataFrame = field(init=False)
    outputs: dict = field(default_factory=dict)
    pending: list = field(default_factory=list)
    pending_cols: set = field(default_factory=set)
    deferred: list = field(default_factory=list)
    _ids: itertools.count = field(default_factory=itertools.count)
    _made: dict = field(default_factory=dict)
    layer: dict = field(default_factory=dict)
    # Columns later steps may still read (None: unknown, keep everything) and
    # columns always kept; the rest is dropped before materialising a batch.
    future: set | None = None
    keep_always: tuple = ()
    batches: int = 0

    def __post_init__(self):
        self.work = self.frame
        self.base = self.frame
        self._columns = set(self.frame.columns)

    def known(self, name: str) -> bool:
        return name in self._columns or name in self.layer or name in self.pending_cols

    # -- helpers
    def _hidden(self, prefix: str) -> str:
        return f"__{prefix}{next(self._ids)}"

    def _add(self, name: str, expr: Column, deps: Sequence[str] = ()) -> None:
        """Queue a projected column for both the working frame and the batch base.

        Projections are applied in layers with one ``withColumns`` each; a new
        layer starts only when an expression reads a column of the current one.
        """
        if name in self.layer or any(d in self.layer for d in deps):
            self._commit()
        self.layer[name] = expr

    def _commit(self) -> None:
        if self.layer:
            self.work = self.work.withColumns(self.layer)
            self.base = self.base.withColumns(self.layer)
            self._columns |= set(self.layer)
            self.layer = {}

    def _needs(self, names: Sequence[str]) -> None:
        if any(n in self.pending_cols for n in names):
            self.flush()

    def _materialise(self, expr: Column, deps: Sequence[str] = ()) -> str:
        """A column name holding ``expr``: the column itself for a plain reference, else a hidden one.

        Identical expressions share one hidden column, so statistics over the
        same key land in the same aggregate.
        """
        text = str(expr)
        match = _PLAIN.match(text)
        if match and (match.group(1) in self._columns or match.group(1) in self.layer):
            return match.group(1)
        if text not in self._made:
            name = self._hidden("in")
            self._add(name, expr, deps)
            self._made[text] = name
        return self._made[text]

    # -- queue frame operators
    def _queue(self, op: FrameOp, inputs: list[Column], deps: Sequence[str]) -> Column:
        out = self._hidden("f")
        if isinstance(op, Count):
            col = self._materialise(inputs[0], deps)
            self.pending.append(_Pending("agg", col, F.count(F.lit(1)), None, out))
        elif isinstance(op, TargetMean):
            col = self._materialise(inputs[0], deps)
            fit = F.expr(op.fit) if op.fit is not None else F.lit(True)
            self.pending.append(_Pending("agg", col, F.avg(F.when(fit, F.col(op.target).cast("double"))), None, out))
        elif isinstance(op, GroupStat):
            value, by = inputs
            by_col = self._materialise(by, deps)
            val_col = self._materialise(value, deps)
            self.pending.append(_Pending("agg", by_col, op.aggregate(F.col(val_col)), None, out))
        elif isinstance(op, FirstSeen):
            col = self._materialise(inputs[0], deps)
            self.pending.append(_Pending("label", None, None, col, out, tuple(op.order_by)))
        else:
            raise TypeError(f"unknown frame operator {op!r}")
        self.pending_cols.add(out)
        return F.col(out)

    def flush(self) -> None:
        """Run every queued frame operator, then apply the steps that waited on them."""
        self._commit()
        if not self.pending:
            return
        by_key: dict[str, list[_Pending]] = {}
        labels: dict[tuple, list[_Pending]] = {}
        for p in self.pending:
            if p.kind == "agg":
                by_key.setdefault(p.key, []).append(p)
            else:
                labels.setdefault(p.order_by, []).append(p)
        # Results are assembled on a narrow (key, results) frame; the wide
        # working frame is joined only once per batch.
        parts = []
        for gkey, reqs in by_key.items():
            stats = self.base.where(F.col(gkey).isNotNull()).groupBy(gkey).agg(*[r.expr.alias(r.out) for r in reqs])
            parts.append(self.base.select(self.key, gkey).join(stats, on=gkey, how="left").drop(gkey))
        for order_by, reqs in labels.items():
            cols = list(dict.fromkeys(r.value_col for r in reqs))
            codes = first_seen_codes(self.base, cols, order_by, [self.key], names={c: f"{c}__code" for c in cols})
            parts.append(codes.select(self.key, *[F.col(f"{r.value_col}__code").alias(r.out) for r in reqs]))
        narrow = parts[0]
        for part in parts[1:]:
            narrow = narrow.join(part, on=self.key, how="inner")
        work = self.work.join(narrow, on=self.key, how="left")
        inner = {n: e for n, e in self.deferred if n.startswith("__")}
        outer = {n: e for n, e in self.deferred if not n.startswith("__")}
        if inner:
            work = work.withColumns(inner)
        if outer:
            work = work.withColumns(outer)
        self.pending, self.pending_cols, self.deferred = [], set(), []
        self.batches += 1
        if self.future is not None:
            needed = set(self.future) | {self.key, *self.keep_always}
            work = work.select(*[c for c in work.columns if c.startswith("__") or c in needed])
        if self.cut:
            work = cut_lineage(work)
        self.work = work
        self.base = work
        self._columns = set(work.columns)

    # -- specs
    def apply(self, spec: Feature) -> None:
        if spec.mode not in MODES:
            raise ValueError(f"mode must be one of {MODES}")
        sources = spec.sources()
        missing = [s for s in sources if not self.known(s)]
        if missing:
            raise ValueError(f"unknown input columns {missing}")
        self._needs(sources)
        cols: tuple = tuple(F.col(s) for s in sources)
        deps: list[str] = list(sources)
        waiting = False
        for op in spec.chain():
            if isinstance(op, FrameOp):
                if len(cols) != op.arity:
                    raise ValueError(f"{type(op).__name__} takes {op.arity} inputs, got {len(cols)}")
                if waiting:
                    # The operator's input waits on a queued one: run the queue first.
                    names = []
                    for c in cols:
                        name = self._hidden("d")
                        self.deferred.append((name, c))
                        names.append(name)
                    self.flush()
                    cols = tuple(F.col(n) for n in names)
                    deps = names
                cols = (self._queue(op, list(cols), deps),)
                waiting = True
            elif callable(op):
                res = op(*cols)
                cols = res if isinstance(res, tuple) else (res,)
            else:
                raise TypeError(f"operator {op!r} is not callable")
        targets = spec.targets()
        if len(targets) != len(cols):
            raise ValueError(f"{len(cols)} results for outputs {targets}")
        for dst, expr in zip(targets, cols):
            self._write(dst, expr, spec, waiting, deps)

    def _write(self, dst: str, expr: Column, spec: Feature, waiting: bool, deps: Sequence[str]) -> None:
        hidden = self._hidden("out")
        if waiting:
            self.deferred.append((hidden, expr))
            self.pending_cols.add(hidden)
            if spec.mode in ("stage", "both"):
                self.deferred.append((dst, F.col(hidden)))
                self.pending_cols.add(dst)
        else:
            self._add(hidden, expr, deps)
            if spec.mode in ("stage", "both"):
                self._add(dst, expr, deps)
        if spec.mode in ("emit", "both"):
            self.outputs.pop(dst, None)
            self.outputs[dst] = (hidden, spec.cast, spec.categorical)

    def result(self, extra: Sequence[str] = ()) -> DataFrame:
        """The key, ``extra`` working columns and every declared output, in declaration order."""
        self.flush()
        self._commit()
        cols = [F.col(self.key), *[F.col(e) for e in extra]]
        for dst, (hidden, cast, categorical) in self.outputs.items():
            c = F.col(hidden)
            if cast:
                c = c.cast(cast)
            meta = {"categorical": True} if categorical else {}
            cols.append(c.alias(dst, metadata=meta) if meta else c.alias(dst))
        return self.work.select(*cols)


def build_features(df: DataFrame, specs: Sequence[Feature], key: str, extra: Sequence[str] = (), cut: bool = True) -> DataFrame:
    """Apply ``specs`` in order to ``df``; returns ``key``, ``extra`` columns and the declared outputs."""
    run = FeatureRun(df, key, cut=cut, keep_always=tuple(extra))
    for i, spec in enumerate(specs):
        run.future = {name for later in specs[i:] for name in later.sources()}
        run.apply(spec)
    run.future = set()
    return run.result(extra)
