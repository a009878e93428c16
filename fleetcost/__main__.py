from fleetcost.cli import main

main()
