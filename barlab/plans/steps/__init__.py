"""Individual job steps, for inspecting or benchmarking each in isolation."""
