SELECT month, channel, responses, promoters, passives, detractors, nps FROM nps_cells
