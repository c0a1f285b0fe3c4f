"""Detect unscalable operators in executed query plans by reading the Spark event log."""

import json
import re
import time
from collections import defaultdict
from contextlib import contextmanager
from threading import Lock
from uuid import uuid4

_FORBIDDEN_OPERATORS = re.compile("Cartesian|NestedLoopJoin|BatchEvalPython")
_PASSTHROUGH_OPERATORS = re.compile(
    "Sort$|Project|WindowGroupLimit|WholeStageCodegen|InputAdapter|ShuffleQueryStage"
)
_IGNORED_EVENTS = [
    *(
        f"SparkListener{name}"
        for name in (
            "TaskStart",
            "TaskEnd",
            "StageSubmitted",
            "StageCompleted",
            "JobStart",
        )
    ),
    "org.apache.spark.sql.execution.ui.SparkListenerSQLAdaptiveExecutionUpdate",
]


def find_unscalable_operators(node):
    """Yield a plan's Cartesian and nested loop joins, row-at-a-time Python UDFs and single-partition windows."""
    if _FORBIDDEN_OPERATORS.search(node["nodeName"]):
        yield node["simpleString"]
    if node["nodeName"] == "Window":
        input_node = node["children"][0]
        while _PASSTHROUGH_OPERATORS.match(input_node["nodeName"]):
            input_node = input_node["children"][0]
        if "Exchange SinglePartition" in input_node[
            "simpleString"
        ] or not _is_partitioned(node["simpleString"]):
            yield node["simpleString"]
    for child in node["children"]:
        yield from find_unscalable_operators(child)


def _is_partitioned(window):
    """Return whether the window spec has partition keys, which Spark lists before the ordering and frame."""
    spec = window.partition("windowspecdefinition(")[2]
    while (
        simplified := re.sub(
            r"^([^(,]*)\((?:[^()]|\((?:[^()]|\([^()]*\))*\))*\)", r"\1", spec
        )
    ) != spec:
        spec = simplified
    return not re.search(" ASC | DESC |specifiedwindowframe", spec.partition(",")[0])


class ExecutedPlans:
    """Tails the event log of a Spark session configured with ``settings``."""

    def __init__(self, folder):
        self.settings = {
            "spark.eventLog.enabled": "true",
            "spark.eventLog.dir": str(folder),
            "spark.eventLog.compress": "false",
            "spark.eventLog.rolling.enabled": "false",
            "spark.eventLog.excludedPatterns": ",".join(_IGNORED_EVENTS),
            "spark.sql.ui.explainMode": "simple",
        }
        self._folder = folder
        self._position = 0
        self._lock = Lock()
        self._found = defaultdict(list)

    @contextmanager
    def all_scalable(self, spark):
        """Fail if this thread or a child thread executes a plan with an unscalable operator."""
        tag = f"guard{uuid4().hex}"
        sc = spark.sparkContext
        sc.addJobTag(tag)
        try:
            yield
        finally:
            sc.removeJobTag(tag)
        spark.range(1).selectExpr(f"id AS after_{tag}").collect()
        self._read_until(f"after_{tag}")
        assert not self._found[tag], f"unscalable: {self._found[tag]}"

    def _read_until(self, marker):
        with self._lock, next(self._folder.iterdir()).open("rb") as log:
            while marker not in self._found:
                log.seek(self._position)
                if not (line := log.readline()).endswith(b"\n"):
                    time.sleep(0.02)
                    continue
                self._position += len(line)
                if b"SQLExecutionStart" in line[:100]:
                    event = json.loads(line)
                    for tag in [
                        *event["jobTags"],
                        *re.findall(
                            r"after_guard\w{32}", event["physicalPlanDescription"]
                        ),
                    ]:
                        self._found[tag] += find_unscalable_operators(
                            event["sparkPlanInfo"]
                        )
