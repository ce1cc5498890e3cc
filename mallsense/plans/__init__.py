"""Jobs: operators chained over an input folder, with stage tables written once and reused."""
