SELECT * FROM first_points
