"""The two extension points: text embedders and chat models used as LLM judges."""
