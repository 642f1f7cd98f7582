"""Individual load and dashboard steps that run in isolation to help debug an incorrect metric."""
