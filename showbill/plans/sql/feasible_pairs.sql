SELECT venueid, actid, venuename, actname, hirecost, standardfee, total_cost, capacity FROM feasible
