"""Generic distributed building blocks, independent of zones and scores."""
