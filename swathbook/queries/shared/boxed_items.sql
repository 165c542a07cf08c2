-- The published items that have a box, with its edges as columns.
SELECT *, bbox.xmin, bbox.ymin, bbox.xmax, bbox.ymax FROM published_items
WHERE bbox.xmin + bbox.ymin + bbox.xmax + bbox.ymax IS NOT NULL
