SELECT seq, vehicle.name AS vehicle_name, driver FROM vehicles
