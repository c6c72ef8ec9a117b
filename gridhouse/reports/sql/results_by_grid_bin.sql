SELECT *
FROM race_analysis
JOIN (VALUES ('P1', 1, 1, 1), ('P2-3', 2, 2, 3), ('P4-5', 3, 4, 5), ('P6-10', 4, 6, 10),
             ('P11-20', 5, 11, 20), ('P21+', 6, 21, 30)
     ) AS bins (grid_bin, bin_no, first_slot, last_slot)
    ON grid_position BETWEEN first_slot AND last_slot
