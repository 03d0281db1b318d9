"""Jobs for the hospital study, which compares patients before and after the pandemic."""
