$weekly_region_counts
