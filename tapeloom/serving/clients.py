"""Text generation clients. They are sent to the executors, so they must be picklable."""

import json
from dataclasses import dataclass, field
from typing import Protocol
from urllib.request import Request, urlopen


@dataclass(frozen=True)
class GenerationConfig:
    """Sampling parameters and request timeout for text generation."""

    temperature: float = 0.3
    top_p: float = 0.9
    max_tokens: int = 200
    timeout_seconds: float = 120


class TextClient(Protocol):
    """Interface for text generation clients. ``complete`` must be thread-safe."""

    model: str

    def complete(self, prompt: str, sampling: GenerationConfig) -> str:
        """Return the completion for a prompt. An exception fails only this prompt."""


@dataclass(frozen=True)
class HttpClient:
    """LLM client for the ``/v1/completions`` endpoint commonly exposed by local model servers."""

    base_url: str
    model: str
    headers: dict[str, str] = field(default_factory=dict, repr=False)

    def complete(self, prompt: str, sampling: GenerationConfig) -> str:
        body = {
            "model": self.model,
            "prompt": prompt,
            "temperature": sampling.temperature,
            "top_p": sampling.top_p,
            "max_tokens": sampling.max_tokens,
        }
        request = Request(
            f"{self.base_url.rstrip('/')}/v1/completions",
            data=json.dumps(body).encode(),
            headers={"Content-Type": "application/json", **self.headers},
        )
        with urlopen(request, timeout=sampling.timeout_seconds) as response:
            return json.load(response)["choices"][0]["text"]


@dataclass(frozen=True)
class OfflineClient:
    """Stub client for runs without a model server. Echoes the prompt without its final instruction line."""

    model: str = "offline-digest"

    def complete(self, prompt: str, sampling: GenerationConfig) -> str:
        context, _, _ = prompt.rpartition("\n")
        return context.replace("\n", " ")
