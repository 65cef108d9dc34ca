"""Film ratings: cleaning, rankings, audience analysis, incremental updates and recommendations."""
