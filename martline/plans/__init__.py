"""End-to-end pipelines that chain several jobs, and batch plans for replaying their backlogs."""
