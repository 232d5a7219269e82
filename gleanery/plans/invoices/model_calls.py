"""Call a hosted language model to extract data from documents, and persist its responses."""

import datetime as dt
import math
import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit, pmod, when, xxhash64

from gleanery.operators.groups import last_per_key
from gleanery.operators.remote import call_per_row, iter_waves
from gleanery.operators.staging import checkpoint
from gleanery.plans.invoices.answers import ANSWER_ORDER
from gleanery.plans.invoices.schemas import prompt
from gleanery.sources.store import TableStore

_CALL_SCHEMA = (
    "doc_id bigint, model string, responded_at timestamp, response string, error string"
)


class Responder(Protocol):
    """Interface for a source of model responses."""

    name: str

    def answer(self, prompts: DataFrame) -> DataFrame:
        """Return `doc_id`, `model`, `responded_at`, and a `response` or `error` for each `doc_id` and `prompt`."""


@dataclass(frozen=True, eq=False)
class RecordedModel:
    """Replays each document's latest stored response, so the job can be rerun without API costs."""

    responses: DataFrame
    name: str = "recorded"

    def answer(self, prompts: DataFrame) -> DataFrame:
        latest = last_per_key(
            self.responses.select("doc_id", *ANSWER_ORDER, "response"),
            ["doc_id"],
            ANSWER_ORDER,
        )
        error = when(isnull("response_id"), "no answer was recorded").alias("error")
        replayed = prompts.join(latest, "doc_id", "left")
        return replayed.select(
            "doc_id", lit(self.name).alias("model"), "responded_at", "response", error
        )


@dataclass(frozen=True)
class Model:
    """A language model, defined by a `name` and a `complete` function that sends a prompt and returns the response.

    `complete` wraps the provider's client. It runs in multiple threads on the executors and should
    load its credentials there. Calls that raise are retried with exponential backoff. Concurrency is
    limited to `threads * tasks` requests.
    """

    name: str
    complete: Callable[[str], str]
    max_attempts: int = 3
    sleep: Callable[[float], None] = time.sleep
    threads: int = 8
    tasks: int | None = None

    def answer(self, prompts: DataFrame) -> DataFrame:
        return call_per_row(prompts, self, _CALL_SCHEMA, self.threads, self.tasks)

    def __call__(self, document: dict) -> Iterator[dict]:
        response = error = None
        for attempt in range(self.max_attempts):
            if attempt:
                self.sleep(2**attempt)
            try:
                response, error = self.complete(document["prompt"]), None
                break
            except Exception as exc:
                error = f"{type(exc).__name__}: {exc}"
        response_fields = {
            "model": self.name,
            "responded_at": dt.datetime.now(dt.UTC),
            "response": response,
        }
        yield {"doc_id": document["doc_id"], **response_fields, "error": error}


def collect_model_responses(
    documents: DataFrame,
    model: Responder,
    store: TableStore,
    wave_size: int = 1_000_000,
) -> DataFrame:
    """Prompt the model for each document it has not answered yet, and return all stored responses.

    Responses are committed to the `responses` table in batches of about `wave_size` documents, so an
    interrupted run repeats at most one batch of paid calls. Calls that exhaust their retries are logged
    in `failed_calls` and retried on the next run.
    """
    if "responses" in store.tables:
        documents = documents.join(
            store.read("responses").where(col("model") == model.name), "doc_id", "anti"
        )
    num_batches = max(1, math.ceil(documents.count() / wave_size))
    for batch in iter_waves(
        documents.select("doc_id", "text"), pmod(xxhash64("doc_id"), lit(num_batches))
    ):
        prompts = batch.select("doc_id", prompt("text").alias("prompt"))
        calls = checkpoint(model.answer(prompts))
        successful_calls = calls.where("error is null").drop("error")
        with store.commit(f"wave-{len(store.batches) + 1}") as commit:
            commit.append(
                "responses",
                successful_calls.select(
                    xxhash64("model", "doc_id").alias("response_id"), "*"
                ),
            )
            commit.append(
                "failed_calls", calls.where("error is not null").drop("response")
            )
    return store.read("responses")
